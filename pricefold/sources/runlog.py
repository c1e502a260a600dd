"""The run log: an append-only table of completed process runs and their marks.

Each process keeps its own cursor: ingestion the last file date it landed,
table loads the highest load time they consumed.  Only rows whose status is
exactly ``Completed`` move a cursor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config, schemas


def _completed(log: DataFrame, process: str) -> DataFrame:
    return log.where((F.col("process_name") == process) & (F.col("process_status") == config.STATUS_COMPLETED))


def mark_column(log: DataFrame, process: str) -> DataFrame:
    """One-row frame holding the process's mark: latest completed load time, else the floor."""
    return _completed(log, process).agg(
        F.coalesce(F.max("processed_table_datetime"), F.lit(config.FLOOR_MARK).cast("timestamp")).alias("mark")
    )


def read_mark(log: DataFrame, process: str) -> dt.datetime:
    """The process's mark as a driver value (one scalar)."""
    return mark_column(log, process).first()["mark"]


def read_marks(log: DataFrame, processes: list[str]) -> dict[str, dt.datetime]:
    """Marks of several processes in one small job."""
    done = log.where(F.col("process_name").isin(processes) & (F.col("process_status") == config.STATUS_COMPLETED))
    found = {r["process_name"]: r["mark"] for r in done.groupBy("process_name").agg(
        F.max("processed_table_datetime").alias("mark")).collect()}
    return {p: found.get(p) or config.FLOOR_MARK for p in processes}


def next_file_date(log: DataFrame, process: str = config.PROCESS_INGEST) -> DataFrame:
    """One-row frame: the day after the latest completed file date, else the first source date."""
    return _completed(log, process).agg(
        F.coalesce(F.date_add(F.max("processed_file_table_date"), 1), F.lit(config.FIRST_SOURCE_DATE)).alias(
            "next_file_date"
        )
    )


def log_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Run log rows (process, file date, status, mark) as a frame."""
    return spark.createDataFrame(rows, schemas.RUN_LOG)


def append(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    """Append run log rows to the log table stored at ``path``."""
    if rows:
        log_rows(spark, rows).coalesce(1).write.mode("append").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the log stored at ``path``; an absent log is empty."""
    try:
        return spark.read.schema(schemas.RUN_LOG).parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schemas.RUN_LOG)
        raise


def process_marks(log: DataFrame) -> DataFrame:
    """Per process: completed and other runs, last file date and last load mark."""
    done = F.col("process_status") == config.STATUS_COMPLETED
    return log.groupBy("process_name").agg(
        F.count(F.when(done, 1)).alias("completed_runs"),
        F.count(F.when(~done | F.col("process_status").isNull(), 1)).alias("other_runs"),
        F.max(F.when(done, F.col("processed_file_table_date"))).alias("last_file_date"),
        F.max(F.when(done, F.col("processed_table_datetime"))).alias("last_mark"),
    )
