"""Long stored observations to analysis-ready wide tables.

The plan shape of :func:`dashboard_view` is two exchanges: a hash aggregate on
``(region_id, obs_date)`` (pivot by conditional aggregates, with map-side
partial aggregation) and a window partitioned by ``region_id``.  Grouping by
the finer key first keeps a region that holds a large share of the raw rows
from landing in one task; after the pivot a region has at most one row per
date, so the window partitions are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.catalog import DEFAULT_ROLES, ENTITY, Roles
from monthline.functions.values import pct_change_exact, pct_change_float, to_flag

WIDE_COLUMNS = ["fed_funds_rate", "cpi_index", "unemployment", "is_recession"]


def cell_values(observations: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """One row per ``(keys, series_id, obs_date)`` holding the largest non-null stored value.

    Exact repeats and keys stored twice collapse; a key is NULL only when all
    its copies are NULL.
    """
    return observations.groupBy(*keys, "series_id", "obs_date").agg(F.max("value").alias("value"))


def pivot_fixed(
    observations: DataFrame, roles: Roles = DEFAULT_ROLES, keys: Sequence[str] = (ENTITY,)
) -> DataFrame:
    """One row per entity and date with one raw value column per role series.

    A date appears when any role series has a stored row for it.  The pivot is
    a single grouped aggregate of ``max(CASE WHEN ...)`` columns, so it needs
    one exchange and no discovery job.
    """
    names = roles.wide_names()
    cells = [
        F.max(F.when(F.col("series_id") == F.lit(series_id), F.col("value"))).alias(column)
        for series_id, column in names.items()
    ]
    wide = (
        observations.where(F.col("series_id").isin(list(names)))
        .groupBy(*keys, "obs_date")
        .agg(*cells)
    )
    return wide.select(*keys, "obs_date", *WIDE_COLUMNS)


def pivot_dynamic(observations: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """Long to wide with one column per series id found, in id order.

    A key stored under two different observation ids is rejected: the job
    raises instead of silently choosing one copy.  Exact replays (same id)
    collapse.  One pass over the keys finds the series ids and repeated keys; the
    pivot then runs with that explicit value list, and its cells collapse replays.
    """
    stored_as = F.struct("observation_id")
    by_key = observations.groupBy(*keys, "series_id", "obs_date").agg((F.min(stored_as) != F.max(stored_as)).alias("repeated"))
    found = by_key.groupBy("series_id").agg(F.max("repeated").alias("repeated")).collect()
    if any(r.repeated for r in found):
        raise ValueError("pivot_dynamic: a (entity, series, date) key is stored more than once")
    series_ids = sorted(r.series_id for r in found if r.series_id is not None)
    return observations.groupBy(*keys, "obs_date").pivot("series_id", series_ids).agg(F.max("value"))


def _entity_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("obs_date")


def inflation(keys: Sequence[str] = (ENTITY,)):
    """Exact change of the price index against the row 12 rows earlier in the entity's date order."""
    return pct_change_exact(F.col("cpi_index"), F.lag("cpi_index", 12).over(_entity_window(keys)))


def dashboard_view(
    observations: DataFrame, roles: Roles = DEFAULT_ROLES, keys: Sequence[str] = (ENTITY,)
) -> DataFrame:
    """Policy rate, exact decimal YoY inflation, unemployment and a recession flag per entity and date.

    YoY compares with the row 12 rows earlier in the entity's date order, so a
    month absent from every series shifts the base while a NULL cell does not.
    """
    wide = pivot_fixed(observations, roles, keys)
    return wide.select(*keys, "obs_date", "fed_funds_rate", inflation(keys).alias("cpi_yoy"), "unemployment", to_flag(F.col("is_recession")).alias("is_recession"))


def analytics_snapshot(
    observations: DataFrame, roles: Roles = DEFAULT_ROLES, keys: Sequence[str] = (ENTITY,)
) -> DataFrame:
    """Six-column wide snapshot in doubles, with the raw index and float YoY (ties to even)."""
    w = _entity_window(keys)
    wide = pivot_fixed(observations, roles, keys)
    base = F.lag(F.col("cpi_index").cast("double"), 12).over(w)

    def double(c: str):
        return F.col(c).cast("double").alias(c)

    return wide.select(
        *keys,
        "obs_date",
        double("cpi_index"),
        double("fed_funds_rate"),
        double("unemployment"),
        double("is_recession"),
        pct_change_float(F.col("cpi_index"), base).alias("cpi_yoy"),
    )
