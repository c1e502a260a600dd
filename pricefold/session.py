"""Session helpers: a local session for tools and tests, and shared work folders.

Jobs that persist intermediate state (checkpoints, staged tables, streaming
checkpoints) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that folder must be shared storage and must be configured; only a
local session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pricefold") -> SparkSession:
    """Build (or reuse) a local session configured like the production jobs expect."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint root, setting a private one only for local sessions."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return configured or os.path.dirname(current.rstrip("/"))
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage visible to every executor"
        )
    root = tempfile.mkdtemp(prefix="pricefold-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def cut(df):
    """Materialise ``df`` with a reliable checkpoint (shared storage), cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint root."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/pricefold-work/{name}-{uuid.uuid4().hex[:12]}"
