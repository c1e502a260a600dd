"""Comparing a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["price_feed", "geocode_responses", "weather_responses", "run_log", "state_keys", "market_keys",
          "variety_keys", "product_history", "nation", "region"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = f"{x:.6g}"
        out.append((x is None, str(x)))
    return tuple(out)


def _rows(table, columns):
    """Rows of an Arrow table as normalised tuples, sorted."""
    data = table.select(columns).to_pylist()
    return sorted((tuple(_norm(r[c]) for c in columns) for r in data), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _fast_equal(con, spark_table, sql, columns) -> bool:
    """Multiset equality computed by DuckDB, doubles rounded to 6 decimals; False means "look closer"."""
    import pyarrow as pa

    def projected(rel_name: str, types) -> str:
        out = []
        for c, t in zip(columns, types):
            q = '"' + c + '"'
            out.append(f"round({q}, 6) AS {q}" if pa.types.is_floating(t) else q)
        return f"SELECT {', '.join(out)} FROM {rel_name}"

    con.register("_spark_result", spark_table)
    ref = con.sql(sql).to_arrow_table().select(columns)
    con.register("_reference_result", ref)
    types = [spark_table.schema.field(c).type for c in columns]
    a, b = projected("_spark_result", types), projected("_reference_result", types)
    diff = con.sql(f"SELECT (SELECT count(*) FROM ({a} EXCEPT ALL {b})) + (SELECT count(*) FROM ({b} EXCEPT ALL {a}))")
    same = diff.fetchall()[0][0] == 0 and spark_table.num_rows == ref.num_rows
    con.unregister("_spark_result")
    con.unregister("_reference_result")
    return same


def assert_same(df, con, sql):
    columns = df.columns
    spark_table = df.toArrow()
    try:
        if _fast_equal(con, spark_table, sql, columns):
            return
    except Exception:  # type combinations DuckDB cannot compare fall through to the exact check
        pass
    a = _rows(spark_table, columns)
    b = _rows(con.sql(sql).to_arrow_table(), columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y), f"first difference at sorted row {i}:\n spark     {x}\n reference {y}"
