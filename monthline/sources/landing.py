"""Fetch replies from the remote API and land them as rows.

Requests are a DataFrame (one row per region and series with a start date),
spread over ``partitions`` tasks; each task's Python worker performs its
requests with a transport and yields one landed row per request, success or
failure, through Arrow batches (``mapInPandas``).  Nothing is collected to
the driver, and a failing request becomes an error row instead of failing the
job.  The API key is passed to the transport only and is scrubbed from any
error text, so it never reaches a column, a plan or a log.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.catalog import API_RESPONSES

ID_BUCKETS = 4096
LANDED_SCHEMA = (
    "region_id string, series_id string, requested_start date, fetched_at timestamp_ntz,"
    " http_status int, body string, error string"
)


class UrlTransport:
    """GET one URL per request, built from ``url_template``; 30 s timeout, no retry.

    The template may use ``{region_id}``, ``{series_id}``, ``{start}`` and
    ``{api_key}``; values are URL-quoted.  ``file://`` templates read a local or
    shared mirror of the API.
    """

    def __init__(self, url_template: str, api_key: str = "", timeout: float = 30.0):
        self.url_template = url_template
        self.api_key = api_key
        self.timeout = timeout

    def _scrub(self, text: str) -> str:
        return text.replace(self.api_key, "***") if self.api_key else text

    def __call__(self, region_id: str, series_id: str, start: str) -> tuple[int | None, str | None, str | None]:
        q = urllib.parse.quote
        url = self.url_template.format(
            region_id=q(region_id or ""), series_id=q(series_id or ""), start=q(start or ""), api_key=q(self.api_key)
        )
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                status = getattr(resp, "status", None) or 200
                return int(status), resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return int(exc.code), None, self._scrub(f"HTTP {exc.code}: {exc.reason}")
        except Exception as exc:
            return None, None, self._scrub(f"{type(exc).__name__}: {exc}")


def fetch_payloads(requests: DataFrame, transport, partitions: int | None = None) -> DataFrame:
    """One landed row per request: ``region_id, series_id, requested_start, fetched_at, http_status, body, error``.

    ``requests`` needs ``region_id``, ``series_id`` and ``start_date``.
    ``partitions`` bounds how many requests run at once across the cluster.
    """
    # Ship this module's code with the task so that executors need not have the
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    reqs = requests.select("region_id", "series_id", F.col("start_date").alias("requested_start"))
    if partitions:
        reqs = reqs.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for region_id, series_id, start in zip(pdf["region_id"], pdf["series_id"], pdf["requested_start"]):
                start_text = start.isoformat() if start is not None else ""
                status, body, error = transport(region_id, series_id, start_text)
                out.append((region_id, series_id, start, dt.datetime.now(), status, body, error))
            yield pd.DataFrame(
                out,
                columns=["region_id", "series_id", "requested_start", "fetched_at", "http_status", "body", "error"],
            ).astype({"http_status": "Int32"})

    return reqs.mapInPandas(run, LANDED_SCHEMA)


def with_response_ids(fetched: DataFrame, first_id: int) -> DataFrame:
    """Fetched replies as landed rows, numbered from ``first_id`` upward (unique, not dense).

    ``fetched`` holds one reply per region and series and must have been
    written, so that no request is repeated.  A number is the pair's rank
    within its hash bucket, buckets interleaved: no task ranks all replies.
    """
    pair = ["region_id", "series_id"]
    bucket = F.pmod(F.xxhash64(*pair), F.lit(ID_BUCKETS))
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(*pair)).cast("bigint") - 1
    numbered = fetched.withColumn("response_id", F.lit(first_id).cast("bigint") + rank * ID_BUCKETS + bucket)
    return numbered.withColumn("landed_at", F.col("fetched_at")).select(*API_RESPONSES.names)
