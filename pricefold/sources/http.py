"""REST lookups run on the executors.

``fetch_all`` takes a DataFrame with one request URL per row and performs
the GETs inside ``mapInPandas``: each task opens its own connection pool,
requests time out and are retried with back-off, and a failure comes back as
a row (status and error text) instead of failing the job.  The number of
partitions bounds the number of concurrent requests.  Responses should be
landed (written) before they are used, because every action or task retry
would otherwise repeat the requests.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]

NOT_FOUND = "HTTP 404"

Fetch = Callable[[str], tuple[int, str]]


def urllib_fetch(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """GET ``url``; returns (HTTP status, body text)."""
    req = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", "replace")


def _with_retries(fetch: Fetch, url: str, attempts: int, backoff: float) -> tuple[int | None, str | None, str | None]:
    error = None
    for attempt in range(attempts):
        try:
            status, body = fetch(url)
            if status < 500 and status != 429:
                return status, body, None
            error = f"HTTP {status}"
        except Exception as exc:  # timeouts and connection errors become rows
            error = f"{type(exc).__name__}: {exc}"
        time.sleep(backoff * (2 ** attempt))
    return None, None, error


def fetch_all(requests: DataFrame, url_col: str, fetch: Fetch = urllib_fetch, partitions: int | None = None,
              attempts: int = 3, backoff: float = 0.5) -> DataFrame:
    """Add ``status``, ``body`` and ``error`` to every request row by calling ``fetch(url)`` on executors."""
    schema = T.StructType(requests.schema.fields + RESPONSE_FIELDS)
    if partitions:
        requests = requests.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [_with_retries(fetch, u, attempts, backoff) for u in pdf[url_col]]
            out = pdf.copy()
            out["status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            yield out

    return requests.mapInPandas(run, schema)


def fetch_csv_files(files: DataFrame, url_col: str, name_col: str, fields: list[str],
                    fetch: Fetch = urllib_fetch, partitions: int | None = None, attempts: int = 3,
                    backoff: float = 0.5) -> DataFrame:
    """Download one headed CSV file per row and parse it on the executors, every field kept as text.

    Returns one row per CSV record with ``fields`` (missing columns NULL, empty
    fields empty text) plus ``name_col``.  A file that cannot be fetched yields
    a single row whose fields are NULL and whose ``fetch_error`` says why
    (``NOT_FOUND`` if the server has no such file).  A task holds one file at a time.
    """
    import csv
    import io

    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields]
                          + [T.StructField(name_col, T.StringType()), T.StructField("fetch_error", T.StringType())])
    if partitions:
        files = files.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url, name in zip(pdf[url_col], pdf[name_col]):
                out = []
                status, body, error = _with_retries(fetch, url, attempts, backoff)
                if status != 200 or body is None:
                    out.append({name_col: name, "fetch_error": error or f"HTTP {status}"})
                else:
                    for record in csv.DictReader(io.StringIO(body)):
                        lowered = {k.strip().lower(): v for k, v in record.items() if k is not None}
                        out.append({**{f: lowered.get(f) for f in fields}, name_col: name})
                yield pd.DataFrame(out, columns=schema.fieldNames(), dtype=object)

    return files.mapInPandas(run, schema)
