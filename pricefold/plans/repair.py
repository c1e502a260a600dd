"""Quarantined price rows that are readable after all: repairing values written in another known form.

A field fails typing if its text breaks the format of the daily files.  Some such texts have one clear meaning: other
notations of a day, a whole number with a point and zeros, and thousands separators.  A row leaves the quarantine when all of its failing
fields are of this kind; nothing else is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import schemas
from pricefold.functions.cleanse import failed_field_flags, parse_decimal, parse_iso_date, parse_row_id, typed_price_columns
from pricefold.plans import silver
from pricefold.session import work_dir
from pricefold.sources import files

DAY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
WHOLE = r"^([+-]?[0-9]+)[.]0+$"
GROUPED = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]+)?$"
REPAIRED = "-repaired"


def repaired_columns() -> dict[str, Column]:
    """For each typed field, its value by the other known forms, or NULL."""
    text = lambda name: F.trim(name)
    day = F.when(text("date_of_pricing").rlike(DAY), F.try_to_date(text("date_of_pricing"), "d/M/yyyy"))
    whole = F.when(text("row_id").rlike(WHOLE), parse_row_id(F.regexp_extract(text("row_id"), WHOLE, 1)))
    amounts = {
        name: F.when(text(name).rlike(GROUPED), parse_decimal(F.translate(text(name), ",", ""), kind.precision, kind.scale))
        for name, kind in schemas.MEASURES.items()
    }
    return {"date_of_pricing": F.coalesce(day, parse_iso_date(text("date_of_pricing"))), "row_id": whole, **amounts}


def split_repaired(quarantined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that can be repaired, typed, and the others as they are."""
    fixes, failed = repaired_columns(), failed_field_flags()
    readable = F.lit(True)
    for name, flag in failed.items():
        readable = readable & (~flag | fixes[name].isNotNull())
    typed = {name: F.coalesce(value, fixes[name]) if name in fixes else value for name, value in typed_price_columns().items()}
    repaired = quarantined.where(readable).select(
        *[value.alias(name) for name, value in typed.items()], "source_file_load_date", "source_file_name",
        F.col("failed_fields").alias("repaired_fields"))
    return repaired, quarantined.where(~readable)


def repair_quarantine_job(spark: SparkSession, quarantine_path: str, repaired_path: str) -> None:
    """Move the repairable rows of the quarantine table's newest version to the repaired rows.

    The repaired rows get a partition named after that version, and only then the quarantine its next version without them.  So a
    rerun after a stop writes the same rows to the same places, and a rerun of a finished repair changes nothing.
    """
    version = files.complete_versions(spark, quarantine_path)[-1]
    if version.endswith(REPAIRED):
        return
    repaired, left = split_repaired(files.read_latest(spark, quarantine_path))
    repaired.write.mode("overwrite").parquet(f"{repaired_path}/{silver.BATCH_COLUMN}={version}")
    files.write_version(left, quarantine_path, version + REPAIRED)


def repair_quarantined_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price rows of the feed that fail typing only by fields of another known form, with their values."""
    root = work_dir(spark, "repair")
    quarantine, repaired = f"{root}/quarantine", f"{root}/repaired"
    files.write_version(silver.validate_prices(spark, folder), quarantine, "0")
    repair_quarantine_job(spark, quarantine, repaired)
    return spark.read.parquet(repaired).drop(silver.BATCH_COLUMN)


# Reference SQL (DuckDB dialect); ``{typed}`` is all rows typed, beside their raw text.
def _amount_sql(name: str, precision: int) -> str:
    return (f"CASE WHEN regexp_full_match(trim(r_{name}), '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]+)?') "
            f"THEN TRY_CAST(replace(trim(r_{name}), ',', '') AS DECIMAL({precision},2)) END")


_FIXES = {
    "date_of_pricing": """CASE WHEN regexp_full_match(trim(r_date_of_pricing), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                               THEN CAST(try_strptime(trim(r_date_of_pricing), '%d/%m/%Y') AS DATE)
                               WHEN regexp_full_match(trim(r_date_of_pricing), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN CAST(try_strptime(trim(r_date_of_pricing), '%Y-%m-%d') AS DATE) END""",
    "row_id": """CASE WHEN regexp_full_match(trim(r_row_id), '[+-]?[0-9]+[.]0+')
                      THEN TRY_CAST(regexp_replace(trim(r_row_id), '[.]0+$', '') AS BIGINT) END""",
    **{name: _amount_sql(name, kind.precision) for name, kind in schemas.MEASURES.items()},
}

REPAIR_QUARANTINED_PRICES_SQL = f"""
SELECT {', '.join(f'coalesce({name}, fixed_{name}) AS {name}' if name in _FIXES else name for name in schemas.RAW_PRICE_FIELDS)},
       source_file_load_date, source_file_name,
       list_filter([{', '.join(f"CASE WHEN r_{name} IS NOT NULL AND {name} IS NULL THEN '{name}' END" for name in _FIXES)}],
                   lambda x: x IS NOT NULL) AS repaired_fields
FROM (SELECT *, {', '.join(f'{sql} AS fixed_{name}' for name, sql in _FIXES.items())} FROM ({{typed}}))
WHERE {' AND '.join(f'(r_{name} IS NULL OR {name} IS NOT NULL OR fixed_{name} IS NOT NULL)' for name in _FIXES)}
  AND ({' OR '.join(f'(r_{name} IS NOT NULL AND {name} IS NULL)' for name in _FIXES)})
"""
