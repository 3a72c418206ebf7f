"""The remote API as a table: a query asks it only for the series and dates that it needs."""

from __future__ import annotations

import datetime as dt
import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition

from monthline.catalog import START_OF_HISTORY
from monthline.functions.values import ISO_DATE, NUMERAL

FORMAT = "indicator_api"
PAIRS_A_TASK = 500


class PairFile(InputPartition):
    """One file of region and series pairs, asked for by one task."""

    def __init__(self, path: str):
        super().__init__(path)


def parsed_reply(body: str) -> Iterator[tuple[dt.date, float | None]]:
    """Dates and values of a reply; other text than a plain numeral is a missing value, elements without a date are left out."""
    for item in json.loads(body, parse_float=str, parse_int=str)["observations"]:
        if item.get("date"):
            if not re.match(ISO_DATE, item["date"]):
                raise ValueError(f"malformed date {item['date']!r}")
            value = str(item.get("value")).strip(" \t\n\v\f\r")
            yield dt.date.fromisoformat(item["date"]), float(value) if re.match(NUMERAL, value) else None


class ApiReader(DataSourceReader):
    """Reads the pairs' files in parallel; filters on series and first date become part of the requests."""

    def __init__(self, transport, folder: str):
        self.transport, self.folder = transport, folder
        self.start, self.series = dt.date.fromisoformat(START_OF_HISTORY), None

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column == "obs_date" and isinstance(f, GreaterThanOrEqual):
                self.start = max(self.start, f.value)
            elif column == "obs_date" and isinstance(f, GreaterThan):
                self.start = max(self.start, f.value + dt.timedelta(1))
            elif column == "series_id" and isinstance(f, (EqualTo, In)):
                wanted = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.series = wanted if self.series is None else self.series & wanted
            yield f  # Spark checks the rows again, so that a source may send more than it was asked for

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(fs.FileSelector(root))
        return [PairFile(x.path) for x in found if x.path.endswith(".parquet")]

    def read(self, partition: PairFile | None) -> Iterator[tuple]:
        import pyarrow.parquet as pq
        from pyarrow import fs

        if partition is None:
            return
        pairs = pq.read_table(partition.value, filesystem=fs.FileSystem.from_uri(self.folder)[0], partitioning=None).to_pylist()
        for pair in pairs:
            region_id, series_id = pair["region_id"], pair["series_id"]
            if self.series is not None and series_id not in self.series:
                continue
            _, body, error = self.transport(region_id, series_id, self.start.isoformat())
            if body is None:
                raise RuntimeError(f"the request for series {series_id} of region {region_id} failed: {error}")
            for date, value in parsed_reply(body):
                yield region_id, series_id, date, value


def source_table(spark: SparkSession, transport, pairs: DataFrame, folder: str) -> DataFrame:
    """What the remote API holds for some pairs: ``region_id``, ``series_id``, ``obs_date``, ``value``.

    Nothing is requested until a query runs.  Its filters on ``series_id`` (equal or
    in a list) and on the first ``obs_date`` are sent with the requests.  A failed
    request fails the query and names its series.  ``transport`` is called as for
    :func:`monthline.sources.landing.fetch_payloads`; ``folder`` is a new shared
    folder for the list of pairs, which may be long: each task reads its own part.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pairs = pairs.select("region_id", "series_id").distinct()
    pairs.repartition(max(1, pairs.count() // PAIRS_A_TASK), "region_id", "series_id").write.parquet(folder)

    class ApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return "region_id string, series_id string, obs_date date, value double"

        def reader(self, schema) -> DataSourceReader:
            return ApiReader(transport, folder)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ApiSource)
    # Spark only plans a source anew for a query that has a filter; without one it would repeat the requests of the query before.
    return spark.read.format(FORMAT).load().where("obs_date >= date'0001-01-01'")
