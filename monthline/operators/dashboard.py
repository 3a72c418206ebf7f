"""Dashboard datasets: year filter, chart lines, scatter points, KPIs and request answers.

Everything here starts from the wide dashboard table, so year-over-year values
are always computed on full history before any year filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.catalog import ENTITY
from monthline.functions.values import month_label_full, month_label_short, percent_label
from monthline.operators.episodes import flag_episodes

LINE_INDICATORS = ["fed_funds_rate", "cpi_yoy", "unemployment"]
DEFAULT_YEAR_LO = 1970


def filter_year_range(wide: DataFrame, year_lo: int | None = DEFAULT_YEAR_LO, year_hi: int | None = None) -> DataFrame:
    """Rows whose year lies in ``[year_lo, year_hi]``; ``None`` leaves that side open.

    The bounds are written as date comparisons so that they reach a Parquet
    scan of a stored wide table; ``year(obs_date)`` would not.
    An upper bound of ``None`` means the latest year present, which no row
    exceeds, so it needs no predicate and no extra pass over the data.
    """
    out = wide
    if year_lo is not None:
        out = out.where(F.col("obs_date") >= F.lit(dt.date(year_lo, 1, 1)))
    if year_hi is not None:
        if year_hi >= 9999:
            return out
        out = out.where(F.col("obs_date") < F.lit(dt.date(year_hi + 1, 1, 1)))
    return out


def indicator_lines(filtered: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """One row per row and charted indicator, value as a double, NULL kept as a gap."""
    return filtered.select(
        *keys, "obs_date", *[F.col(c).cast("double").alias(c) for c in LINE_INDICATORS]
    ).unpivot([*keys, "obs_date"], LINE_INDICATORS, "indicator", "value")


def _point_columns(keys: Sequence[str]):
    return [
        *keys,
        "obs_date",
        F.col("unemployment").cast("double").alias("unemployment"),
        F.col("cpi_yoy").cast("double").alias("cpi_yoy"),
        F.col("fed_funds_rate").cast("double").alias("fed_funds_rate"),
        month_label_short(F.col("obs_date")).alias("label"),
    ]


def phillips_points(filtered: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """Rows where rate, inflation and unemployment are all known, with a short month label."""
    return filtered.na.drop(subset=["unemployment", "cpi_yoy", "fed_funds_rate"]).select(
        *_point_columns(keys)
    )


def latest_complete_point(filtered: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """Per entity, the latest row with unemployment and inflation known; the rate may be NULL."""
    complete = filtered.na.drop(subset=["unemployment", "cpi_yoy"])
    latest = complete.groupBy(*keys).agg(
        F.max_by(F.struct("obs_date", "unemployment", "cpi_yoy", "fed_funds_rate"), F.col("obs_date")).alias("p")
    )
    return latest.select(*keys, "p.*").select(*_point_columns(keys))


def latest_kpis(wide: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """Headline values per entity, each the latest non-null of its own column.

    The three values may come from different months.  ``max_by`` is keyed on a
    date that is NULL where the value is NULL, so NULL values never win.
    """

    def latest(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("obs_date"))).alias(c)

    kpis = wide.groupBy(*keys).agg(
        latest("fed_funds_rate"),
        latest("cpi_yoy"),
        latest("unemployment"),
        F.max("obs_date").alias("latest_month"),
    )
    return kpis.select(
        *keys,
        "fed_funds_rate",
        "cpi_yoy",
        "unemployment",
        "latest_month",
        month_label_full(F.col("latest_month")).alias("month_label"),
        percent_label(F.col("fed_funds_rate"), 2).alias("rate_label"),
        percent_label(F.col("cpi_yoy"), 2).alias("inflation_label"),
        percent_label(F.col("unemployment"), 1).alias("unemployment_label"),
    )


def year_bounds(wide: DataFrame, keys: Sequence[str] = (ENTITY,), default_lo: int = DEFAULT_YEAR_LO) -> DataFrame:
    """First and last year per entity and the default chart range ``[default_lo, last_year]``."""
    b = wide.groupBy(*keys).agg(F.min("obs_date").alias("lo"), F.max("obs_date").alias("hi"))
    return b.select(
        *keys,
        F.year("lo").alias("first_year"),
        F.year("hi").alias("last_year"),
        F.lit(default_lo).cast("int").alias("default_lo"),
        F.year("hi").alias("default_hi"),
    )


class DashboardDatasets(NamedTuple):
    """The four chart datasets for one year range, plus a per-entity size summary."""

    lines: DataFrame
    episodes: DataFrame
    points: DataFrame
    latest_point: DataFrame
    summary: DataFrame
    rows: DataFrame


def dashboard_datasets(
    wide: DataFrame,
    year_lo: int | None = DEFAULT_YEAR_LO,
    year_hi: int | None = None,
    keys: Sequence[str] = (ENTITY,),
    persist: bool = False,
) -> DashboardDatasets:
    """Build every chart dataset of the dashboard from one filtered input.

    With ``persist`` the filtered rows are kept (memory, spilling to disk) so
    that consuming all four datasets computes the wide table once; call
    ``rows.unpersist()`` when done.  A lost executor's part is recomputed from
    lineage.
    """
    filtered = filter_year_range(wide, year_lo, year_hi)
    if persist:
        filtered = filtered.persist(StorageLevel.MEMORY_AND_DISK)
    lines = indicator_lines(filtered, keys)
    episodes = flag_episodes(filtered, keys=keys)
    points = phillips_points(filtered, keys)
    latest = latest_complete_point(filtered, keys)
    sizes = filtered.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        (F.count("fed_funds_rate") + F.count("cpi_yoy") + F.count("unemployment")).alias("n_line_values"),
        F.count_if(
            F.col("unemployment").isNotNull() & F.col("cpi_yoy").isNotNull() & F.col("fed_funds_rate").isNotNull()
        ).alias("n_points"),
        F.max(F.when(F.col("unemployment").isNotNull() & F.col("cpi_yoy").isNotNull(), F.col("obs_date"))).alias(
            "latest_point_date"
        ),
    )
    n_episodes = episodes.groupBy(*keys).agg(F.count("*").alias("n_episodes"))
    summary = sizes.join(n_episodes, list(keys), "left").select(
        *keys,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_line_values").cast("bigint").alias("n_line_values"),
        F.coalesce(F.col("n_episodes"), F.lit(0)).cast("bigint").alias("n_episodes"),
        F.col("n_points").cast("bigint").alias("n_points"),
        "latest_point_date",
    )
    return DashboardDatasets(lines, episodes, points, latest, summary, filtered)


def year_stats(wide: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """Per entity and calendar year, the facts needed to answer any year range by summing.

    ``n_starts`` counts rows that begin a recession run in full history.  A
    range cut can add one run (its first row continues a run from before the
    range) and drop one (its last row is still in a run); ``first_continues``
    and ``last_on`` carry those two facts for the year's first and last row.
    """
    w = Window.partitionBy(*keys).orderBy("obs_date")
    on = F.coalesce(F.col("is_recession") == F.lit(1), F.lit(False))
    rows = wide.select(
        *keys,
        "obs_date",
        F.year("obs_date").alias("year"),
        on.alias("on"),
        F.lag(on, 1, False).over(w).alias("prev_on"),
        (F.col("unemployment").isNotNull() & F.col("cpi_yoy").isNotNull()).alias("complete"),
        F.col("fed_funds_rate").isNotNull().alias("has_rate"),
    )
    return rows.groupBy(*keys, "year").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("on") & ~F.col("prev_on")).alias("n_starts"),
        F.count_if(F.col("complete") & F.col("has_rate")).alias("n_points"),
        F.max(F.when(F.col("complete"), F.col("obs_date"))).alias("latest_point_date"),
        F.min_by(F.col("on") & F.col("prev_on"), F.col("obs_date")).alias("first_continues"),
        F.max_by(F.col("on"), F.col("obs_date")).alias("last_on"),
    )


def answer_chart_requests(
    requests: DataFrame, wide: DataFrame, keys: Sequence[str] = (ENTITY,)
) -> DataFrame:
    """Dataset sizes and latest point for every logged ``(region, year_lo, year_hi)`` request.

    Requests are deduplicated by id, then collapsed to distinct
    ``(region, year_lo, year_hi)`` ranges, which are few even when one popular
    range dominates the log.  Each range joins its region's per-year facts
    (at most one row per calendar year of history, so the fan-out is bounded)
    and sums them; runs cut by the range edges are corrected with the first
    and last year's boundary flags.  The answers join back to the requests on
    the range, an equi-join that adaptive execution splits if one range is hot.
    """
    (key,) = keys
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", key, "year_lo", "year_hi")
    stats = year_stats(wide, keys)
    known = stats.select(key).distinct().withColumn("known", F.lit(True))
    reqs = reqs.join(known, key, "left").withColumn(
        "valid",
        F.coalesce(F.col("known"), F.lit(False))
        & F.col("year_lo").isNotNull()
        & F.col("year_hi").isNotNull()
        & (F.col("year_lo") <= F.col("year_hi")),
    )
    ranges = reqs.where("valid").select(key, "year_lo", "year_hi").distinct()
    s = stats.alias("s")
    r = ranges.alias("r")
    hits = r.join(
        s,
        (F.col(f"r.{key}") == F.col(f"s.{key}"))
        & (F.col("s.year") >= F.col("r.year_lo"))
        & (F.col("s.year") <= F.col("r.year_hi")),
        "inner",
    ).select(F.col(f"r.{key}").alias(key), "r.year_lo", "r.year_hi", "s.*").drop(F.col(f"s.{key}"))
    per_range = hits.groupBy(key, "year_lo", "year_hi").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_starts").alias("n_starts"),
        F.sum("n_points").alias("n_points"),
        F.max("latest_point_date").alias("latest_point_date"),
        F.min_by("first_continues", "year").alias("first_continues"),
        F.max_by("last_on", "year").alias("last_on"),
    )
    n_episodes = (
        F.col("n_starts")
        + F.when(F.col("first_continues"), F.lit(1)).otherwise(F.lit(0))
        - F.when(F.col("last_on"), F.lit(1)).otherwise(F.lit(0))
    )
    answers = per_range.select(
        key, "year_lo", "year_hi", "n_rows", n_episodes.alias("n_episodes"), "n_points", "latest_point_date"
    )
    joined = reqs.join(answers, [key, "year_lo", "year_hi"], "left")

    def count_or_zero(c: str):
        return F.when(F.col("valid"), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    return joined.select(
        "request_id",
        key,
        "year_lo",
        "year_hi",
        "valid",
        count_or_zero("n_rows"),
        count_or_zero("n_episodes"),
        count_or_zero("n_points"),
        F.when(F.col("valid"), F.col("latest_point_date")).alias("latest_point_date"),
    )
