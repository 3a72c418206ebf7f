"""Published tables: write a new version, then repoint the catalog table to it.

A reader of ``<database>.<table>`` sees either the previous version or the new
one, never a half-written folder, because the catalog location changes only
after the write job has committed.  Overwriting a folder that the same plan
reads is never needed.  Assumes one writer per table.

The fact table and the dashboard table are partitioned by observation year.  A
load writes new versions of the years it touches.  Readers see such a table
through a view, which names the current folder of every year; one replacement of
the view publishes all written years together.  A run that stops before it leaves
readers on the old version of every year, and a frame read before a publication
goes on reading what it has read.  Untouched years are neither read nor rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.catalog import INDICATOR_SERIES, OBSERVATIONS

DIMENSION = "series_dim"
FACTS = "observations"
PARTITION = "obs_year"
YEAR_PROPERTY = "folder.of."
SOURCE_PROPERTY = "made.from."
ID_MARKS = "id_marks"
VERSIONED_FACTS = T.StructType(
    OBSERVATIONS.fields
    + [
        T.StructField("source_fetched_at", T.TimestampNTZType()),
        T.StructField("source_response_id", T.LongType()),
    ]
)
ID_MARK_SCHEMA = T.StructType([T.StructField("max_id", T.LongType())])


class Store:
    """Tables of one database, each stored as versioned Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"monthline_{uuid.uuid4().hex[:10]}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _new_location(self, name: str) -> str:
        stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    def create_if_missing(self, name: str, schema: T.StructType) -> None:
        """``CREATE TABLE IF NOT EXISTS`` backed by an empty first version."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_database'")
        if self.exists(name):
            return
        location = self._new_location(name)
        self.spark.createDataFrame([], schema).write.parquet(location)
        self.spark.catalog.createTable(
            f"{self.database}.{name}", path=location, source="parquet", schema=schema
        )

    def create_tables(self) -> None:
        """The series dimension and the year-partitioned fact table, if missing."""
        self.create_if_missing(DIMENSION, INDICATOR_SERIES)
        self.create_by_year(FACTS, VERSIONED_FACTS)

    def facts(self, years: list[int] | None = None) -> DataFrame:
        """The fact table without its partition column; ``years`` prunes to those partitions."""
        t = self.table(FACTS)
        if years is not None:
            t = t.where(F.col(PARTITION).isin([int(y) for y in years]))
        return t.drop(PARTITION)

    def create_by_year(self, name: str, schema: T.StructType) -> None:
        """A table partitioned by observation year, with no years yet, if missing."""
        if not self.exists(name):
            self._show_years(name, schema, {})

    def _by_year(self, name: str, prefix: str) -> dict[int, str]:
        if not self.exists(name):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {int(r[0][len(prefix) :]): r[1] for r in rows if r[0].startswith(prefix)}

    def folders_by_year(self, name: str) -> dict[int, str]:
        """The current folder of every year of a table."""
        return self._by_year(name, YEAR_PROPERTY)

    def sources_by_year(self, name: str) -> dict[int, str]:
        """The folders that a derived table was last made from, by year."""
        return self._by_year(name, SOURCE_PROPERTY)

    def _show_years(self, name: str, schema: T.StructType, folders: dict[int, str], sources: dict[int, str] | None = None) -> None:
        """Let readers see these folders, in one step that replaces all that they saw before."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_database'")
        version = f"{name}_{dt.datetime.now():%Y%m%dt%H%M%S}_{uuid.uuid4().hex[:8]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(version)} ({columns}, `{PARTITION}` INT) USING parquet "
            f"PARTITIONED BY (`{PARTITION}`) LOCATION '{self.root}/{name}/base'"
        )
        if folders:
            specs = " ".join(f"PARTITION (`{PARTITION}`={y}) LOCATION '{x}'" for y, x in folders.items())
            self.spark.sql(f"ALTER TABLE {self.qualified(version)} ADD {specs}")
        noted = [(YEAR_PROPERTY, folders), (SOURCE_PROPERTY, sources or {})]
        named = ", ".join([f"'{prefix}{y}' = '{x}'" for prefix, found in noted for y, x in found.items()] or ["'years' = 'none'"])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ({named}) AS SELECT * FROM {self.qualified(version)}")

    def write_years(self, name: str, df: DataFrame, schema: T.StructType, cluster_by: list[str], grouped: bool = False) -> dict[int, str]:
        """Write ``df`` as new versions of the years it holds and return their folders; readers do not see them yet.

        ``grouped``: few partitions of ``df`` hold rows of the same year, so they are written as they are.
        """
        location = self._new_location(name)
        # Range-partition on (year, cluster keys) before writing: each task then
        # writes one contiguous slice, so a year is a few large files sorted by
        # the cluster keys (whose Parquet statistics prune filters on them)
        # instead of one small file per task and year.
        rows = df.select(*[f.name for f in schema.fields]).withColumn(PARTITION, F.year("obs_date"))
        if not grouped:
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(n, PARTITION, *cluster_by)
        # Every merge writes its years anew; zstd makes the sorted ids and dates much smaller than the default does.
        rows.write.partitionBy(PARTITION).option("compression", "zstd").parquet(location)
        written_schema = T.StructType(schema.fields + [T.StructField(PARTITION, T.IntegerType())])
        years = self.spark.read.schema(written_schema).parquet(location).select(PARTITION).distinct().collect()
        return {int(r[0]): f"{location}/{PARTITION}={r[0]}" for r in years}

    def publish_years(self, name: str, schema: T.StructType, folders: dict[int, str], emptied: Iterable[int] = (), sources: dict[int, str] | None = None) -> None:
        """Show readers new folders of some years, all at once; the years in ``emptied`` vanish, others stay.

        ``sources`` notes what a derived table was made from, in the same step.
        """
        gone = set(emptied)
        current = {y: x for y, x in self.folders_by_year(name).items() if y not in gone}
        self._show_years(name, schema, current | folders, sources)

    def publish_by_year(self, name: str, df: DataFrame, schema: T.StructType, cluster_by: list[str]) -> dict[int, str]:
        """Write ``df`` as new versions of the years it holds, then publish them together.

        Years not in ``df`` keep their current version.  Returns the new folders.
        """
        folders = self.write_years(name, df, schema, cluster_by)
        self.publish_years(name, schema, folders)
        return folders

    def by_year(self, name: str, year_lo: int | None = None, year_hi: int | None = None) -> DataFrame:
        """A year-partitioned table read for ``[year_lo, year_hi]``; only those partitions are scanned."""
        t = self.table(name)
        if year_lo is not None:
            t = t.where(F.col(PARTITION) >= F.lit(int(year_lo)))
        if year_hi is not None:
            t = t.where(F.col(PARTITION) <= F.lit(int(year_hi)))
        return t.drop(PARTITION)

    def publish_facts(self, df: DataFrame, grouped: bool = False) -> list[int]:
        """Write ``df`` as new versions of the years it holds, then publish them together.

        Returns the years published.  Years not in ``df`` keep their current version.
        ``grouped`` is as for :meth:`write_years`.
        """
        self.create_tables()
        folders = self.write_years(FACTS, df, VERSIONED_FACTS, ["region_id", "series_id"], grouped)
        if folders:
            top = self.spark.read.schema(VERSIONED_FACTS).parquet(*folders.values()).agg(F.max("observation_id")).first()[0]
            self.append(ID_MARKS, self.spark.createDataFrame([(int(top),)], ID_MARK_SCHEMA))
            self.publish_years(FACTS, VERSIONED_FACTS, folders)
        return sorted(folders)

    def has_facts(self) -> bool:
        return bool(self.folders_by_year(FACTS))

    def next_observation_id(self, bootstrap: DataFrame | None = None) -> int:
        """First id above every id issued so far.

        Read from the small log of per-run maxima, so the fact table is not
        scanned; ``bootstrap`` (a table being loaded into an empty store) is
        scanned once when the log is empty.
        """
        marks = self.read_log(ID_MARKS, ID_MARK_SCHEMA).agg(F.max("max_id")).first()[0]
        top = marks
        if bootstrap is not None:
            b = bootstrap.agg(F.max("observation_id")).first()[0]
            top = b if top is None else (top if b is None else max(top, b))
        return 1 if top is None else int(top) + 1

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and repoint the table only on success."""
        location = self._new_location(name)
        df.write.parquet(location)
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
        else:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_database'")
            self.spark.catalog.createTable(f"{self.database}.{name}", path=location, source="parquet")
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only log table (one committed write job per call)."""
        df.write.mode("append").parquet(f"{self.root}/{name}")

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception:
            return self.spark.createDataFrame([], schema)
