"""Questions about policy and recessions, answered from the dashboard table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.operators.incremental import PAIR
from monthline.operators.wide import cell_values

MONTH = 32  # month keys leave room for the day, so that whole months are multiples of it


def month_key(date: str) -> Column:
    """A number in date order; the same day of the month k calendar months later has a key larger by ``k * MONTH``."""
    return (F.year(date) * 12 + F.month(date)) * MONTH + F.dayofmonth(date)


def months_away(column: str, months: int, by: str = "region_id") -> Column:
    """A column's value on the same day that many calendar months later (before, if negative); NULL without such a row."""
    frame = Window.partitionBy(by).orderBy(month_key("obs_date")).rangeBetween(months * MONTH, months * MONTH)
    return F.first(column).over(frame)


def policy_lag_effects(view: DataFrame, most_months: int = 24) -> DataFrame:
    """How far a year's change of the policy rate goes with what unemployment and inflation do in the months after it.

    One row per region and lag of 1 to ``most_months`` months: the number of dates
    with both changes known and their Pearson correlation, which is NULL for fewer
    than three dates or where one side is constant.  All lags come from range
    frames of one window by region, so that absent months never shift a
    comparison; the grouping after it needs no further exchange.
    """
    lags = [
        F.struct(
            F.lit(k).alias("lag_months"),
            (months_away("unemployment", k) - F.col("unemployment")).alias("u"),
            (months_away("cpi_yoy", k) - F.col("cpi_yoy")).alias("i"),
        )
        for k in range(1, most_months + 1)
    ]
    change = F.col("fed_funds_rate") - months_away("fed_funds_rate", -12)
    rows = view.select("region_id", change.alias("r"), F.array(*lags).alias("lags")).select("region_id", "r", F.inline("lags"))

    def outcome(name: str, label: str) -> list[Column]:
        both = F.col("r").isNotNull() & F.col(name).isNotNull()
        x, y = F.when(both, F.col("r")), F.when(both, F.col(name))
        varied = (F.count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        a, b = x.cast("double"), y.cast("double")
        together = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))  # corr itself fails on a constant side
        return [F.count(x).alias(f"n_{label}"), F.when(varied, together).alias(f"corr_{label}")]

    return rows.groupBy("region_id", "lag_months").agg(*outcome("u", "unemployment"), *outcome("i", "inflation"))


def recession_profile(view: DataFrame) -> DataFrame:
    """Change of each indicator from the start to the end of every closed recession, and its unemployment peak.

    The end is the first row after the recession and counts as part of it here.
    Rows find their recession by counting the starts before them, so that nothing
    is joined: one window by region, and a grouping within it.
    """
    w = Window.partitionBy("region_id").orderBy("obs_date")
    on = F.coalesce(F.col("is_recession") == 1, F.lit(False))
    rows = view.withColumn("on", on).withColumn("before", F.lag("on", 1, False).over(w))
    rows = rows.withColumn("episode", F.count_if(F.col("on") & ~F.col("before")).over(w)).where("on or before")
    peak = F.max(F.when(F.col("unemployment").isNotNull(), F.struct("unemployment", (-F.unix_date("obs_date")).alias("earliest"))))
    change = lambda c: (F.max_by(c, "obs_date") - F.min_by(c, "obs_date"))
    found = rows.groupBy("region_id", "episode").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        change("fed_funds_rate").alias("rate_change"),
        change("cpi_yoy").alias("inflation_change"),
        change("unemployment").alias("unemployment_change"),
        peak.alias("peak"),
        F.bool_and("on").alias("open"),
    )
    peaks = [F.col("peak.unemployment").alias("unemployment_peak"), F.date_from_unix_date(-F.col("peak.earliest")).alias("peak_date")]
    return found.where("not open").select("region_id", "start_date", "end_date", "rate_change", "inflation_change", "unemployment_change", *peaks)


def mean_above(column: str, target: int = 0) -> Column:
    """The mean of an exact column less a target, rounded once to 2 places, half away from zero."""
    return F.round(F.sum(column) / F.count(column).cast("decimal(12,0)") - target, 2).cast("decimal(20,2)")


def mandate_scorecard(view: DataFrame, inflation: int = 2, unemployment: int = 4) -> DataFrame:
    """Per region and year, how far inflation and unemployment lay from their targets, and how often above them."""
    known = view.where(F.col("cpi_yoy").isNotNull() & F.col("unemployment").isNotNull())
    high, idle = F.col("cpi_yoy") > inflation, F.col("unemployment") > unemployment
    return known.groupBy("region_id", F.year("obs_date").alias("year")).agg(
        F.count("*").alias("n_rows"),
        mean_above("cpi_yoy", inflation).alias("inflation_gap"),
        mean_above("unemployment", unemployment).alias("unemployment_gap"),
        F.count_if(high).alias("n_inflation_above"),
        F.count_if(idle).alias("n_unemployment_above"),
        F.count_if(high & idle).alias("n_both_above"),
    )


def similar_past_months(view: DataFrame, k: int = 10) -> DataFrame:
    """The k months of each region's past that were most like its latest complete one, and what the next year brought.

    Distances are compared exactly; of equally near months the later comes first.
    """
    names = {"fed_funds_rate": "rate_change", "cpi_yoy": "inflation_change", "unemployment": "unemployment_change"}
    known = F.lit(True)
    for c in names:
        known &= F.col(c).isNotNull()
    rows = view.select("region_id", "obs_date", *names, *[(months_away(c, 12) - F.col(c)).alias(x) for c, x in names.items()]).where(known)
    now = F.max(F.struct("obs_date", *names)).over(Window.partitionBy("region_id"))
    rows = rows.withColumn("now", now).where(month_key("obs_date") <= month_key("now.obs_date") - 12 * MONTH)
    apart = sum(((F.col(c) - F.col(f"now.{c}")).cast("decimal(16,4)") * (F.col(c) - F.col(f"now.{c}")).cast("decimal(16,4)")).cast("decimal(36,8)") for c in names)
    nearest = Window.partitionBy("region_id").orderBy("apart", F.desc("obs_date"))
    ranked = rows.withColumn("apart", apart).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("region_id", "rank", F.col("now.obs_date").alias("now_date"), "obs_date", F.sqrt(F.col("apart").cast("double")).alias("distance"), *names.values())


def suspect_values(observations: DataFrame, rules: DataFrame, factor: int = 20) -> DataFrame:
    """Stored values that stand out from both neighbours by over ``factor`` times their series' typical change.

    The typical change is the median absolute difference of consecutive values.  A
    lasting move to a new level is no outlier; the first and last value have one
    neighbour only.  ``in_range`` tells whether the series' rule lets the value
    through.
    """
    w = Window.partitionBy(*PAIR).orderBy("obs_date")
    rows = cell_values(observations).where("value is not null")
    rows = rows.withColumn("previous_value", F.lag("value").over(w)).withColumn("next_value", F.lead("value").over(w))
    whole = lambda x: (x * 10000).cast("long")  # four places as integers, so that nothing is rounded
    median = F.percentile(whole(F.abs(F.col("value") - F.col("previous_value"))), F.lit(0.5)).over(Window.partitionBy(*PAIR))
    rows = rows.withColumn("typical", median).where("typical > 0")
    away = [whole(F.col("value") - F.col(c)) for c in ("previous_value", "next_value")]
    limit = F.col("typical") * factor
    above = F.coalesce(away[0] > limit, F.lit(True)) & F.coalesce(away[1] > limit, F.lit(True))
    below = F.coalesce(away[0] < -limit, F.lit(True)) & F.coalesce(away[1] < -limit, F.lit(True))
    value = F.col("value").cast("double")
    in_range = F.coalesce(value >= F.col("lo"), F.lit(True)) & F.coalesce(value <= F.col("hi"), F.lit(True))
    return rows.where(above | below).join(rules.select("series_id", "lo", "hi"), "series_id", "left").select(
        *PAIR, "obs_date", "value", "previous_value", "next_value", (F.col("typical") / 10000).alias("typical_change"), in_range.alias("in_range")
    )
