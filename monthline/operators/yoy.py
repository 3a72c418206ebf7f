"""Year-over-year change of every stored series.

Row lag (12 rows back) is what the dashboard tables use; calendar lag
compares with the same month and day one year earlier and so is not shifted
by absent months.  Both are one window partitioned by entity and series
after a grouped collapse of repeated keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.catalog import ENTITY
from monthline.functions.values import pct_change_exact, pct_change_float
from monthline.operators.wide import cell_values


def _series_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, "series_id").orderBy("obs_date")


def yoy_decimal(observations: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """Exact decimal YoY against the row 12 observations earlier, half away from zero."""
    cells = cell_values(observations, keys)
    base = F.lag("value", 12).over(_series_window(keys))
    return cells.select(
        *keys, "series_id", "obs_date", "value", base.alias("base")
    ).withColumn("yoy", pct_change_exact(F.col("value"), F.col("base")))


def yoy_float(observations: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """Float YoY against the row 12 observations earlier, ties to even."""
    cells = cell_values(observations, keys)
    base = F.lag(F.col("value").cast("double"), 12).over(_series_window(keys))
    return cells.select(
        *keys,
        "series_id",
        "obs_date",
        F.col("value").cast("double").alias("value"),
        base.alias("base"),
    ).withColumn("yoy", pct_change_float(F.col("value"), F.col("base")))


def yoy_calendar_lag(observations: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """Exact YoY against the same month and day one year earlier.

    The window orders by ``yyyymmdd`` as an integer, so "one year earlier,
    same month and day" is exactly the range frame ``[-10000, -10000]``: no
    self-join and no extra exchange.  29 February has no base.
    """
    cells = cell_values(observations, keys)
    day_number = F.year("obs_date") * 10000 + F.month("obs_date") * 100 + F.dayofmonth("obs_date")
    w = (
        Window.partitionBy(*keys, "series_id")
        .orderBy(F.col("day_number"))
        .rangeBetween(-10000, -10000)
    )
    return (
        cells.withColumn("day_number", day_number)
        .withColumn("base", F.first("value").over(w))
        .select(*keys, "series_id", "obs_date", "value", "base")
        .withColumn("yoy", pct_change_exact(F.col("value"), F.col("base")))
    )


def yoy_same_period(observations: DataFrame, series: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """Exact YoY of quarterly and weekly series against the same period one year earlier.

    A quarterly value is compared with the latest one of the same calendar
    quarter, a weekly one with the nearest within three days of the same date
    (the earlier on a tie).  Both bases lie in a range frame of the series' own
    window, so absent periods never shift them and nothing is joined.
    """
    frequency = F.lower(F.trim("frequency"))
    period = series.select(
        "series_id", F.when(frequency == "quarterly", "quarter").when(frequency.startswith("weekly"), "week").alias("_period")
    ).where("_period is not null")
    cells = cell_values(observations.join(period, "series_id", "left_semi"), keys).join(period, "series_id")
    row = F.struct("obs_date", "value")
    by_series = Window.partitionBy(*keys, "series_id")
    in_quarter = F.max(row).over(by_series.orderBy(F.year("obs_date") * 4 + F.quarter("obs_date")).rangeBetween(-4, -4))
    near = F.collect_list(row).over(by_series.orderBy(F.unix_date("obs_date")).rangeBetween(-369, -362))
    goal = F.add_months("obs_date", -12)
    cells = cells.withColumn("_quarter", in_quarter).withColumn("_near", near).withColumn("_goal", goal)
    distance = lambda x: F.abs(F.datediff(x["obs_date"], F.col("_goal")))
    close = F.transform(F.filter("_near", lambda x: distance(x) <= 3), lambda x: F.struct(distance(x).alias("days"), x["obs_date"].alias("obs_date"), x["value"].alias("value")))
    cells = cells.withColumn("_week", F.array_min(close))
    pick = lambda c: F.when(F.col("_period") == "quarter", F.col("_quarter")[c]).otherwise(F.col("_week")[c])
    return cells.select(
        *keys, "series_id", "obs_date", "value", pick("obs_date").alias("base_date"), pick("value").alias("base")
    ).withColumn("yoy", pct_change_exact(F.col("value"), F.col("base")))
