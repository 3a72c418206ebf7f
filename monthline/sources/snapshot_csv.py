"""The wide snapshot as CSV: export, typed read-back and the dashboard's fallback load."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.functions.values import to_flag

log = logging.getLogger(__name__)

SNAPSHOT = T.StructType(
    [
        T.StructField("region_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("cpi_index", T.DoubleType()),
        T.StructField("fed_funds_rate", T.DoubleType()),
        T.StructField("unemployment", T.DoubleType()),
        T.StructField("is_recession", T.DoubleType()),
        T.StructField("cpi_yoy", T.DoubleType()),
    ]
)

VIEW_COLUMNS = [
    ("fed_funds_rate", "decimal(12,4)"),
    ("cpi_yoy", "decimal(20,2)"),
    ("unemployment", "decimal(12,4)"),
]


# Written and read alike: text keeps its spaces, quotes and line breaks; an empty text is not NULL.
FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_snapshot_csv(
    snapshot: DataFrame,
    path: str,
    single_file: bool = False,
    order_by: tuple[str, ...] = ("region_id", "obs_date"),
) -> str:
    """Export the snapshot under ``path`` with a header row; NULL becomes an empty field; no index column.

    Each export is a new subfolder, which is returned; readers of ``path`` take
    the newest finished one, so an export replaces the one before it without
    deleting anything or leaving readers a half-written file.

    Rows are written in ``order_by`` order (a distributed range sort, done only
    here at the output).  The output is a folder of part files written in
    parallel; ``single_file`` coalesces to one part only when a consumer needs
    a single file.
    """
    keys = [c for c in order_by if c in snapshot.columns]
    out = snapshot.orderBy(*keys) if keys else snapshot
    out = out.coalesce(1) if single_file else out
    folder = f"{path.rstrip('/')}/export-{time.time_ns():020d}"
    out.write.options(**FORMAT, dateFormat="yyyy-MM-dd", nullValue="", emptyValue='""').csv(folder)
    return folder


def newest_export(spark: SparkSession, path: str) -> str:
    """The newest finished export under ``path``, or ``path`` itself if it holds plain CSV files."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/export-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((x.getPath().getParent().toString() for x in found), default=path)


def log_preview(snapshot: DataFrame, n: int = 5) -> list:
    """Log the last ``n`` snapshot rows, oldest first (a bounded top-k, not a collect)."""
    rows = snapshot.orderBy(F.col("obs_date").desc(), F.col("region_id").desc()).limit(n).collect()
    rows = list(reversed(rows))
    for r in rows:
        log.info("snapshot tail: %s", r.asDict())
    return rows


def read_snapshot_csv(spark: SparkSession, path: str, schema: T.StructType = SNAPSHOT) -> DataFrame:
    """Read the newest snapshot exported under ``path`` as typed rows; unquoted empty fields are NULL.

    Columns are matched by their names in the header; those that the file lacks
    are missing in the result as well.
    """
    folder = newest_export(spark, path)
    reader = spark.read.options(**FORMAT, multiLine=True, mode="FAILFAST", nullValue="\u0001", emptyValue="")
    names = reader.csv(folder).columns
    typed = {f.name: f.dataType for f in schema}
    rows = reader.schema(T.StructType([T.StructField(x, T.StringType()) for x in names])).csv(folder)
    return rows.select(*[F.col(x).cast(typed[x]).alias(x) for x in typed if x in names])


def conform_snapshot(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows in the dashboard view's five columns and types.

    ``cpi_yoy`` is taken as is, the flag is rounded half away from zero, and a
    role column absent from the CSV becomes a NULL column.
    """
    cols = set(snapshot.columns)

    def col_or_null(name: str, cast: str):
        return (F.col(name) if name in cols else F.lit(None)).cast(cast).alias(name)

    flag = to_flag(F.col("is_recession").cast("decimal(20,4)")) if "is_recession" in cols else F.lit(None)
    return snapshot.select(
        "region_id",
        "obs_date",
        col_or_null("fed_funds_rate", "decimal(12,4)"),
        col_or_null("cpi_yoy", "decimal(20,2)"),
        col_or_null("unemployment", "decimal(12,4)"),
        flag.cast("smallint").alias("is_recession"),
    )


def load_with_fallback(spark: SparkSession, view_name: str, csv_path: str) -> DataFrame:
    """The published wide view if it can be read, else the snapshot CSV in the view's shape.

    The trial read pulls a single row, which is enough to resolve the view and
    open its first files; a fault that only later files would show is not seen.
    """
    try:
        view = spark.table(view_name)
        view.limit(1).collect()
        return view
    except Exception as exc:
        log.warning("view %s unavailable (%s); reading %s", view_name, type(exc).__name__, csv_path)
        return conform_snapshot(read_snapshot_csv(spark, csv_path))
