"""Typing of raw price text into silver columns.

Rules, all expressed as built-in column expressions so they run inside
whole-stage code generation:

* ``date_of_pricing``: exactly ``dd/MM/yyyy`` naming a real day, else NULL.
* ``row_id``: optional sign and digits (surrounding spaces ignored) that fit a
  64-bit integer, else NULL; ``12.0`` is NULL.
* measures: a decimal number after trimming spaces, rounded half up to two
  places; thousands separators, ``NaN``, empty or other text and overflow
  give NULL.
* the six name columns pass through untouched (no trimming).

``strict=True`` turns every value that fails these rules into a task error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold import schemas

# Characters a value may contain; the cast then checks the syntax.  A character-set
# test is cheaper than a regular expression and rejects what the casts would
# otherwise accept beyond the rules (non-ASCII digits, tabs and other white space).
_INTEGER_CHARS = "0123456789+-"
_NUMBER_CHARS = "0123456789+-.eE"


def _only(c: Column, chars: str) -> Column:
    return F.translate(c, chars, "") == ""


def _trim_spaces(c: Column) -> Column:
    return F.trim(c)


def parse_pricing_date(c: Column) -> Column:
    """``dd/MM/yyyy`` text to a date; anything else (or an impossible day) is NULL.

    The pattern parses strictly (two-digit day and month, ASCII digits only), so
    with the length fixed at ten characters nothing but ``dd/MM/yyyy`` types.
    """
    return F.when(F.length(c) == 10, F.try_to_date(c, "dd/MM/yyyy"))


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date, else NULL (strict pattern, length fixed at ten)."""
    return F.when(F.length(c) == 10, F.try_to_date(c, "yyyy-MM-dd"))


def parse_row_id(c: Column) -> Column:
    """Integer text within 64 bits to bigint, else NULL."""
    t = _trim_spaces(c)
    return F.when(_only(t, _INTEGER_CHARS), t.try_cast("bigint"))


def parse_decimal(c: Column, precision: int, scale: int = 2) -> Column:
    """Decimal text to ``decimal(precision, scale)`` rounded half up, else NULL."""
    t = _trim_spaces(c)
    return F.when(_only(t, _NUMBER_CHARS), t.try_cast(f"decimal({precision},{scale})"))


def typed_price_columns(prefix: str = "") -> dict[str, Column]:
    """Typed expressions of the twelve price fields, keyed by output name."""
    cols: dict[str, Column] = {
        "date_of_pricing": parse_pricing_date(F.col(prefix + "date_of_pricing")),
        "row_id": parse_row_id(F.col(prefix + "row_id")),
    }
    for name in schemas.NAME_FIELDS:
        cols[name] = F.col(prefix + name)
    for name, dtype in schemas.MEASURES.items():
        cols[name] = parse_decimal(F.col(prefix + name), dtype.precision, dtype.scale)
    return cols


def failed_field_flags(prefix: str = "") -> dict[str, Column]:
    """For each typed field, true when its text is non-null but types to NULL."""
    typed = typed_price_columns(prefix)
    checked = ["date_of_pricing", "row_id", *schemas.MEASURES]
    return {name: F.col(prefix + name).isNotNull() & typed[name].isNull() for name in checked}


def failed_fields(prefix: str = "") -> Column:
    """Array of the names of fields that fail typing, in table column order."""
    flags = failed_field_flags(prefix)
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]))


def type_prices(raw: DataFrame, keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Project raw price text to the twelve typed fields plus ``keep`` columns copied as they are.

    With ``strict`` a row with any field that fails typing raises an error naming
    the fields, instead of becoming NULL.
    """
    keep = keep or []
    typed = typed_price_columns()
    out = [typed[name].alias(name) for name in schemas.RAW_PRICE_FIELDS]
    if strict:
        where = F.col("source_file_name") if "source_file_name" in raw.columns else F.lit("?")
        message = F.concat(F.lit("unparsable price fields ["), F.array_join(failed_fields(), ","),
                           F.lit("] in file "), F.coalesce(where, F.lit("?")))
        out[0] = (F.when(F.size(failed_fields()) > 0, F.raise_error(message))
                  .otherwise(typed["date_of_pricing"]).alias("date_of_pricing"))
    return raw.select(*out, *[F.col(k) for k in keep])
