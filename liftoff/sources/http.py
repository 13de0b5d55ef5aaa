"""Fetch a table of endpoint URLs on the executors.

Each input row names one URL.  The fetch runs inside the tasks that hold the
rows (``mapInPandas``, one Arrow batch at a time), so a large table of URLs is
spread over the cluster with no shuffle and nothing passes through the Spark
driver.  Every row comes back once, with the response or the error that
replaced it, in the same shape as the poll log (``status_code``,
``content_type``, ``body``, ``error``, ``elapsed_ms``), so fetched rows can be
landed and ingested like logged polls.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from liftoff.session import work_dir

FETCH_FIELDS = [
    StructField("fetched_at", TimestampNTZType(), True),
    StructField("status_code", IntegerType(), True),
    StructField("content_type", StringType(), True),
    StructField("body", StringType(), True),
    StructField("error", StringType(), True),
    StructField("elapsed_ms", IntegerType(), True),
]


def fetch_urls(requests: DataFrame, url_col: str = "url", timeout_s: float = 10.0,
               schemes: tuple[str, ...] = ("http", "https")) -> DataFrame:
    """``requests`` with the fetch result columns of ``FETCH_FIELDS`` added.

    Input columns named like a result column are replaced by the fetch result.
    An address of another scheme than ``schemes`` is an error of its row and is
    not opened: addresses found in data could name files of the executors.
    """
    # Defined here so the batch function ships whole to the Python workers.
    def fetch_one(url: str | None, timeout_s: float) -> dict:
        """One GET: the response (any status) or the error that stopped it."""
        started = time.monotonic()
        out = {"fetched_at": pd.Timestamp.utcnow().tz_localize(None), "status_code": None,
               "content_type": None, "body": None, "error": None}
        if url is None or not str(url).strip():
            out["error"] = "no url"
        elif str(url).strip().partition(":")[0].lower() not in schemes:
            out["error"] = "scheme not allowed"
        else:
            try:
                with urllib.request.urlopen(str(url).strip(), timeout=timeout_s) as response:
                    # A non-HTTP URL (file://) has no status; reading it whole counts as 200.
                    status = getattr(response, "status", None)
                    out["status_code"] = int(status) if status is not None else 200
                    out["content_type"] = response.headers.get("Content-Type")
                    out["body"] = response.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                # An HTTP error status is still a response: keep its status and body.
                out["status_code"] = int(err.code)
                out["content_type"] = err.headers.get("Content-Type") if err.headers else None
                out["body"] = err.read().decode("utf-8", errors="replace") if err.fp else None
            except Exception as err:  # connection refused, DNS failure, timeout, bad URL
                out["error"] = f"{type(err).__name__}: {err}"
        out["elapsed_ms"] = int((time.monotonic() - started) * 1000)
        return out

    result_names = {f.name for f in FETCH_FIELDS}
    keep = [f for f in requests.schema.fields if f.name not in result_names]
    schema = StructType(keep + FETCH_FIELDS)
    keep_names = [f.name for f in keep]

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fetched = pd.DataFrame([fetch_one(u, timeout_s) for u in batch[url_col].tolist()],
                                   index=batch.index)
            out = pd.concat([batch[keep_names], fetched], axis=1)
            out["status_code"] = out["status_code"].astype("Int32")
            out["elapsed_ms"] = out["elapsed_ms"].astype("Int32")
            yield out[[f.name for f in schema.fields]]

    return requests.select(*keep_names).mapInPandas(fetch_batches, schema)


def land_urls(requests: DataFrame, url_col: str = "url", timeout_s: float = 10.0, **options) -> DataFrame:
    """Every distinct URL of ``requests``, fetched once and written before it is returned.

    The rows have the shape of a poll log (``polled_at``, the URL and the
    response), so they can be ingested as polls, and reading them again sends no
    request again.
    """
    path = work_dir(requests.sparkSession, "fetched-urls")
    fetch_urls(requests.select(url_col).distinct(), url_col, timeout_s, **options).withColumnRenamed(
        "fetched_at", "polled_at").write.parquet(path)
    return requests.sparkSession.read.parquet(path)
