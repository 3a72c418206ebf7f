"""Wide tables, year-over-year changes and dashboard datasets over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline.operators import dashboard as dash
from monthline.operators import episodes, profile, wide, yoy
from monthline.session import run_dir
from monthline.sources.snapshot_csv import log_preview, write_snapshot_csv
from monthline.sources.tables import read_table

VIEW_NAME = "macro_dashboard"


def _view(spark: SparkSession, base_dir: str) -> DataFrame:
    return wide.dashboard_view(read_table(spark, base_dir, "observations"))


def dashboard_view(spark: SparkSession, base_dir: str, view_name: str = VIEW_NAME) -> DataFrame:
    """The analysis-ready wide table, also published as a temporary view named ``view_name``."""
    view = _view(spark, base_dir)
    view.createOrReplaceTempView(view_name)
    return view


def pivot_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per region and date with the raw value of each role series."""
    return wide.pivot_fixed(read_table(spark, base_dir, "observations"))


def pivot_dynamic(spark: SparkSession, base_dir: str) -> DataFrame:
    """One column per series found.  The stored table holds keys under two ids, which
    this pivot rejects, so it runs over the table collapsed to one row per key."""
    from monthline.operators.incremental import collapse_stored

    return wide.pivot_dynamic(collapse_stored(read_table(spark, base_dir, "observations")))


def yoy_decimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact YoY of every stored series against the row 12 observations earlier."""
    return yoy.yoy_decimal(read_table(spark, base_dir, "observations"))


def yoy_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """Float YoY (ties to even) of every stored series against the row 12 observations earlier."""
    return yoy.yoy_float(read_table(spark, base_dir, "observations"))


def yoy_calendar_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact YoY of every stored series against the same month and day one year earlier."""
    return yoy.yoy_calendar_lag(read_table(spark, base_dir, "observations"))


def yoy_same_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """YoY of quarterly and weekly series against the same quarter or week one year earlier."""
    return yoy.yoy_same_period(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "indicator_series"))


def analytics_snapshot(spark: SparkSession, base_dir: str, csv_path: str | None = None) -> DataFrame:
    """The six-column snapshot, exported as CSV (header, empty field for NULL) with a logged preview."""
    snap = wide.analytics_snapshot(read_table(spark, base_dir, "observations"))
    path = csv_path or f"{run_dir(spark, 'analytics_snapshot')}/snapshot_csv"
    write_snapshot_csv(snap, path)
    log_preview(snap)
    return snap


def tail_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` snapshot rows of each region, ranked 1 (oldest) to ``n`` (latest)."""
    snap = wide.analytics_snapshot(read_table(spark, base_dir, "observations"))
    latest_first = Window.partitionBy("region_id").orderBy(F.col("obs_date").desc())
    kept = snap.withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") <= n)
    per_region = Window.partitionBy("region_id")
    rank = F.count("*").over(per_region) - F.col("_rn") + 1
    return kept.select(
        "region_id",
        "obs_date",
        rank.cast("int").alias("rank"),
        "cpi_index",
        "fed_funds_rate",
        "unemployment",
        "is_recession",
        "cpi_yoy",
    )


def filter_year_range(spark: SparkSession, base_dir: str, year_lo: int | None = 1970, year_hi: int | None = None):
    """Dashboard rows whose year lies in ``[year_lo, year_hi]``, YoY computed on full history."""
    return dash.filter_year_range(_view(spark, base_dir), year_lo, year_hi)


def indicator_lines(spark: SparkSession, base_dir: str, year_lo: int | None = 1970, year_hi: int | None = None):
    """Date and value pairs of the three charted indicators for the chosen years."""
    return dash.indicator_lines(filter_year_range(spark, base_dir, year_lo, year_hi))


def flag_episodes(spark: SparkSession, base_dir: str, year_lo: int | None = None, year_hi: int | None = None):
    """Closed recession episodes in the chosen years (whole history by default)."""
    return episodes.flag_episodes(filter_year_range(spark, base_dir, year_lo, year_hi))


def flag_episodes_open(spark: SparkSession, base_dir: str, year_lo: int | None = None, year_hi: int | None = None):
    """Recession episodes including a run still open at the last row (NULL end)."""
    return episodes.flag_episodes(filter_year_range(spark, base_dir, year_lo, year_hi), include_open=True)


def episode_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed episodes per region over the whole history: count, rows inside, first start, last end."""
    return episodes.episode_summary(_view(spark, base_dir))


def phillips_points(spark: SparkSession, base_dir: str, year_lo: int | None = 1970, year_hi: int | None = None):
    """Scatter points where rate, inflation and unemployment are all known, with month labels."""
    return dash.phillips_points(filter_year_range(spark, base_dir, year_lo, year_hi))


def latest_complete_point(
    spark: SparkSession, base_dir: str, year_lo: int | None = 1970, year_hi: int | None = None
):
    """Per region, the latest row in range with unemployment and inflation known."""
    return dash.latest_complete_point(filter_year_range(spark, base_dir, year_lo, year_hi))


def latest_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline values per region, each the latest known value of its own column, with labels."""
    return dash.latest_kpis(_view(spark, base_dir))


def year_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last year per region and the default chart range."""
    return dash.year_bounds(_view(spark, base_dir))


def dashboard_datasets(
    spark: SparkSession, base_dir: str, year_lo: int | None = 1970, year_hi: int | None = None
) -> DataFrame:
    """Per-region sizes of the four chart datasets for one year range.

    The datasets themselves are published as the temporary views ``chart_lines``,
    ``chart_episodes``, ``chart_points`` and ``chart_latest_point``.
    """
    found = dash.dashboard_datasets(_view(spark, base_dir), year_lo, year_hi)
    for name in ("lines", "episodes", "points", "latest_point"):
        getattr(found, name).createOrReplaceTempView(f"chart_{name}")
    return found.summary


def dashboard_batch_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to every logged chart request."""
    return dash.answer_chart_requests(read_table(spark, base_dir, "chart_requests"), _view(spark, base_dir))


def phillips_curve_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fit over the whole history's scatter points."""
    return profile.phillips_curve_fit(dash.phillips_points(_view(spark, base_dir)))


# Expected rows stated in SQL (DuckDB dialect) over the tables registered as views
# under their names.  The tests compare each query above with its statement.  Exact
# percent changes are written in scaled integers: h = 10000 * (C - B) / B in
# hundredths, rounded half away from zero, where C and B are the values times
# 10000.


def _exact_yoy_sql(value: str, base: str) -> str:
    c = f"CAST({value} * 10000 AS HUGEINT)"
    b = f"CAST({base} * 10000 AS HUGEINT)"
    n = f"(10000 * ({c} - {b}))"
    rounded = f"(sign({n}) * sign({b}) * ((abs({n}) // abs({b})) + CASE WHEN 2 * (abs({n}) % abs({b})) >= abs({b}) THEN 1 ELSE 0 END))"
    return (
        f"CASE WHEN {value} IS NULL OR {base} IS NULL OR {base} = 0 THEN NULL "
        f"ELSE CAST(CAST({rounded} AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) END"
    )


PIVOT_FIXED_SQL = """
SELECT region_id, obs_date,
       max(CASE WHEN series_id = 'POLRATE' THEN value END) AS fed_funds_rate,
       max(CASE WHEN series_id = 'CPIX' THEN value END) AS cpi_index,
       max(CASE WHEN series_id = 'JOBLESS' THEN value END) AS unemployment,
       max(CASE WHEN series_id = 'RECIND' THEN value END) AS is_recession
FROM observations
WHERE series_id IN ('POLRATE', 'CPIX', 'JOBLESS', 'RECIND')
GROUP BY region_id, obs_date
"""

DASHBOARD_VIEW_SQL = f"""
WITH cells AS ({PIVOT_FIXED_SQL}),
lagged AS (
  SELECT *, lag(cpi_index, 12) OVER (PARTITION BY region_id ORDER BY obs_date) AS base FROM cells
)
SELECT region_id, obs_date, fed_funds_rate,
       {_exact_yoy_sql("cpi_index", "base")} AS cpi_yoy,
       unemployment,
       CAST(round(is_recession, 0) AS SMALLINT) AS is_recession
FROM lagged
"""

ANALYTICS_SNAPSHOT_SQL = f"""
WITH cells AS ({PIVOT_FIXED_SQL}),
d AS (
  SELECT region_id, obs_date, CAST(cpi_index AS DOUBLE) AS cpi_index,
         CAST(fed_funds_rate AS DOUBLE) AS fed_funds_rate, CAST(unemployment AS DOUBLE) AS unemployment,
         CAST(is_recession AS DOUBLE) AS is_recession,
         lag(CAST(cpi_index AS DOUBLE), 12) OVER (PARTITION BY region_id ORDER BY obs_date) AS base
  FROM cells
)
SELECT region_id, obs_date, cpi_index, fed_funds_rate, unemployment, is_recession,
       CASE WHEN base IS NULL OR base = 0 OR cpi_index IS NULL THEN NULL
            ELSE round_even(((cpi_index / base - 1) * 100) * 100, 0) / 100 END AS cpi_yoy
FROM d
"""

_CELLS_SQL = """
SELECT region_id, series_id, obs_date, max(value) AS value
FROM observations GROUP BY region_id, series_id, obs_date
"""

YOY_DECIMAL_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
l AS (SELECT *, lag(value, 12) OVER (PARTITION BY region_id, series_id ORDER BY obs_date) AS base FROM cells)
SELECT region_id, series_id, obs_date, value, base, {_exact_yoy_sql("value", "base")} AS yoy FROM l
"""

YOY_FLOAT_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
l AS (
  SELECT region_id, series_id, obs_date, CAST(value AS DOUBLE) AS value,
         lag(CAST(value AS DOUBLE), 12) OVER (PARTITION BY region_id, series_id ORDER BY obs_date) AS base
  FROM cells
)
SELECT *, CASE WHEN value IS NULL OR base IS NULL OR base = 0 THEN NULL
               ELSE round_even(((value / base - 1) * 100) * 100, 0) / 100 END AS yoy
FROM l
"""

YOY_CALENDAR_LAG_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
l AS (
  SELECT c.*, p.value AS base
  FROM cells c LEFT JOIN cells p
    ON p.region_id = c.region_id AND p.series_id = c.series_id
   AND year(p.obs_date) = year(c.obs_date) - 1
   AND month(p.obs_date) = month(c.obs_date) AND day(p.obs_date) = day(c.obs_date)
)
SELECT region_id, series_id, obs_date, value, base, {_exact_yoy_sql("value", "base")} AS yoy FROM l
"""

FILTER_YEAR_RANGE_SQL = f"""
SELECT * FROM ({DASHBOARD_VIEW_SQL}) WHERE year(obs_date) >= 1970
"""

INDICATOR_LINES_SQL = f"""
WITH f AS ({FILTER_YEAR_RANGE_SQL})
SELECT region_id, obs_date, 'fed_funds_rate' AS indicator, CAST(fed_funds_rate AS DOUBLE) AS value FROM f
UNION ALL SELECT region_id, obs_date, 'cpi_yoy', CAST(cpi_yoy AS DOUBLE) FROM f
UNION ALL SELECT region_id, obs_date, 'unemployment', CAST(unemployment AS DOUBLE) FROM f
"""

_RUNS_SQL = f"""
WITH v AS ({DASHBOARD_VIEW_SQL}),
f AS (
  SELECT region_id, obs_date, coalesce(is_recession = 1, false) AS is_on,
         row_number() OVER (PARTITION BY region_id ORDER BY obs_date) AS rn
  FROM v
),
g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY region_id, is_on ORDER BY obs_date) AS grp FROM f
),
runs AS (
  SELECT region_id, min(obs_date) AS start_date, max(rn) AS last_rn, count(*) AS n_rows
  FROM g WHERE is_on GROUP BY region_id, grp
)
"""

FLAG_EPISODES_SQL = (
    _RUNS_SQL
    + """
SELECT r.region_id, r.start_date, f.obs_date AS end_date
FROM runs r JOIN f ON f.region_id = r.region_id AND f.rn = r.last_rn + 1
"""
)

FLAG_EPISODES_OPEN_SQL = (
    _RUNS_SQL
    + """
SELECT r.region_id, r.start_date, f.obs_date AS end_date
FROM runs r LEFT JOIN f ON f.region_id = r.region_id AND f.rn = r.last_rn + 1
"""
)

EPISODE_SUMMARY_SQL = (
    _RUNS_SQL
    + """
, closed AS (
  SELECT r.region_id, r.start_date, f.obs_date AS end_date, r.n_rows
  FROM runs r JOIN f ON f.region_id = r.region_id AND f.rn = r.last_rn + 1
)
SELECT e.region_id, count(c.start_date) AS n_episodes, coalesce(sum(c.n_rows), 0) AS n_rows,
       min(c.start_date) AS first_start, max(c.end_date) AS last_end
FROM (SELECT DISTINCT region_id FROM v) e LEFT JOIN closed c ON c.region_id = e.region_id
GROUP BY e.region_id
"""
)

PHILLIPS_POINTS_SQL = f"""
SELECT region_id, obs_date, CAST(unemployment AS DOUBLE) AS unemployment, CAST(cpi_yoy AS DOUBLE) AS cpi_yoy,
       CAST(fed_funds_rate AS DOUBLE) AS fed_funds_rate, strftime(obs_date, '%b %Y') AS label
FROM ({FILTER_YEAR_RANGE_SQL})
WHERE unemployment IS NOT NULL AND cpi_yoy IS NOT NULL AND fed_funds_rate IS NOT NULL
"""

LATEST_COMPLETE_POINT_SQL = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY obs_date DESC) AS k
  FROM ({FILTER_YEAR_RANGE_SQL}) WHERE unemployment IS NOT NULL AND cpi_yoy IS NOT NULL
)
SELECT region_id, obs_date, CAST(unemployment AS DOUBLE) AS unemployment, CAST(cpi_yoy AS DOUBLE) AS cpi_yoy,
       CAST(fed_funds_rate AS DOUBLE) AS fed_funds_rate, strftime(obs_date, '%b %Y') AS label
FROM c WHERE k = 1
"""

LATEST_KPIS_SQL = f"""
WITH v AS ({DASHBOARD_VIEW_SQL}),
k AS (
  SELECT region_id,
         arg_max(fed_funds_rate, obs_date) FILTER (WHERE fed_funds_rate IS NOT NULL) AS fed_funds_rate,
         arg_max(cpi_yoy, obs_date) FILTER (WHERE cpi_yoy IS NOT NULL) AS cpi_yoy,
         arg_max(unemployment, obs_date) FILTER (WHERE unemployment IS NOT NULL) AS unemployment,
         max(obs_date) AS latest_month
  FROM v GROUP BY region_id
)
SELECT region_id, fed_funds_rate, cpi_yoy, unemployment, latest_month,
       strftime(latest_month, '%B %Y') AS month_label,
       CAST(CAST(round(fed_funds_rate, 2) AS DECIMAL(38,2)) AS VARCHAR) || '%' AS rate_label,
       CAST(CAST(round(cpi_yoy, 2) AS DECIMAL(38,2)) AS VARCHAR) || '%' AS inflation_label,
       CAST(CAST(round(unemployment, 1) AS DECIMAL(38,1)) AS VARCHAR) || '%' AS unemployment_label
FROM k
"""

YEAR_BOUNDS_SQL = f"""
SELECT region_id, year(min(obs_date)) AS first_year, year(max(obs_date)) AS last_year,
       1970 AS default_lo, year(max(obs_date)) AS default_hi
FROM ({DASHBOARD_VIEW_SQL}) GROUP BY region_id
"""

TAIL_PREVIEW_SQL = f"""
WITH s AS ({ANALYTICS_SNAPSHOT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY obs_date DESC) AS k,
             count(*) OVER (PARTITION BY region_id) AS n FROM s)
SELECT region_id, obs_date, CAST(least(n, 5) - k + 1 AS INTEGER) AS rank,
       cpi_index, fed_funds_rate, unemployment, is_recession, cpi_yoy
FROM r WHERE k <= 5
"""

_RANGE_RUNS_SQL = f"""
WITH v AS ({DASHBOARD_VIEW_SQL}),
f AS (
  SELECT *, coalesce(is_recession = 1, false) AS is_on,
         row_number() OVER (PARTITION BY region_id ORDER BY obs_date) AS rn
  FROM v WHERE year(obs_date) >= 1970
),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY region_id, is_on ORDER BY obs_date) AS grp FROM f),
runs AS (SELECT region_id, max(rn) AS last_rn FROM g WHERE is_on GROUP BY region_id, grp),
closed AS (SELECT r.region_id FROM runs r JOIN f ON f.region_id = r.region_id AND f.rn = r.last_rn + 1)
"""

DASHBOARD_DATASETS_SQL = (
    _RANGE_RUNS_SQL
    + """
, sizes AS (
  SELECT region_id, count(*) AS n_rows,
         count(fed_funds_rate) + count(cpi_yoy) + count(unemployment) AS n_line_values,
         count(*) FILTER (WHERE unemployment IS NOT NULL AND cpi_yoy IS NOT NULL AND fed_funds_rate IS NOT NULL) AS n_points,
         max(obs_date) FILTER (WHERE unemployment IS NOT NULL AND cpi_yoy IS NOT NULL) AS latest_point_date
  FROM f GROUP BY region_id
), eps AS (SELECT region_id, count(*) AS n_episodes FROM closed GROUP BY region_id)
SELECT s.region_id, s.n_rows, s.n_line_values, coalesce(e.n_episodes, 0) AS n_episodes, s.n_points, s.latest_point_date
FROM sizes s LEFT JOIN eps e ON e.region_id = s.region_id
"""
)

DASHBOARD_BATCH_REQUESTS_SQL = f"""
WITH v AS ({DASHBOARD_VIEW_SQL}),
req AS (SELECT DISTINCT request_id, region_id, year_lo, year_hi FROM chart_requests),
known AS (SELECT DISTINCT region_id FROM v),
rq AS (
  SELECT req.*, (k.region_id IS NOT NULL AND year_lo IS NOT NULL AND year_hi IS NOT NULL AND year_lo <= year_hi) AS valid
  FROM req LEFT JOIN known k ON k.region_id = req.region_id
),
f AS (
  SELECT rq.request_id, v.*, coalesce(v.is_recession = 1, false) AS is_on,
         row_number() OVER (PARTITION BY rq.request_id ORDER BY v.obs_date) AS rn
  FROM rq JOIN v ON v.region_id = rq.region_id AND year(v.obs_date) BETWEEN rq.year_lo AND rq.year_hi
  WHERE rq.valid
),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY request_id, is_on ORDER BY obs_date) AS grp FROM f),
runs AS (SELECT request_id, max(rn) AS last_rn FROM g WHERE is_on GROUP BY request_id, grp),
closed AS (SELECT r.request_id FROM runs r JOIN f ON f.request_id = r.request_id AND f.rn = r.last_rn + 1),
sizes AS (
  SELECT request_id, count(*) AS n_rows,
         count(*) FILTER (WHERE unemployment IS NOT NULL AND cpi_yoy IS NOT NULL AND fed_funds_rate IS NOT NULL) AS n_points,
         max(obs_date) FILTER (WHERE unemployment IS NOT NULL AND cpi_yoy IS NOT NULL) AS latest_point_date
  FROM f GROUP BY request_id
),
eps AS (SELECT request_id, count(*) AS n_episodes FROM closed GROUP BY request_id)
SELECT rq.request_id, rq.region_id, rq.year_lo, rq.year_hi, rq.valid,
       CASE WHEN rq.valid THEN coalesce(s.n_rows, 0) END AS n_rows,
       CASE WHEN rq.valid THEN coalesce(e.n_episodes, 0) END AS n_episodes,
       CASE WHEN rq.valid THEN coalesce(s.n_points, 0) END AS n_points,
       CASE WHEN rq.valid THEN s.latest_point_date END AS latest_point_date
FROM rq LEFT JOIN sizes s ON s.request_id = rq.request_id LEFT JOIN eps e ON e.request_id = rq.request_id
"""

PHILLIPS_CURVE_FIT_SQL = f"""
WITH p AS (
  SELECT region_id, CAST(unemployment AS DOUBLE) AS x, CAST(cpi_yoy AS DOUBLE) AS y
  FROM ({DASHBOARD_VIEW_SQL})
  WHERE unemployment IS NOT NULL AND cpi_yoy IS NOT NULL AND fed_funds_rate IS NOT NULL
),
m AS (
  SELECT region_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         corr(y, x) AS r, var_pop(x) AS vx, var_pop(y) AS vy
  FROM p GROUP BY region_id
)
SELECT region_id, n,
       CASE WHEN n >= 3 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n >= 3 AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN r * r END AS r2
FROM m
"""


def dashboard_table(
    spark: SparkSession, base_dir: str, year_lo: int | None = 1970, year_hi: int | None = None
) -> DataFrame:
    """The dashboard table written once partitioned by year, then read for a year range.

    The read scans only the partitions of the requested years; the rows equal
    :func:`filter_year_range` for the same range.
    """
    from monthline.plans.loaders import publish_dashboard_table, read_dashboard_table
    from monthline.sources.store import Store

    store = Store(spark, run_dir(spark, "dashboard-table"))
    publish_dashboard_table(store, read_table(spark, base_dir, "observations"))
    return read_dashboard_table(store, year_lo, year_hi)


def recession_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recession probability per region for months from 2020 on, from a model fitted on earlier months."""
    from monthline.operators.nowcast import recession_nowcast as fit_and_score

    return fit_and_score(_view(spark, base_dir)).scores

PIVOT_DYNAMIC_SQL = """
WITH collapsed AS (
  SELECT region_id, series_id, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY region_id, series_id, obs_date
                                 ORDER BY updated_at DESC, observation_id DESC) AS k
    FROM observations) WHERE k = 1
)
PIVOT collapsed ON series_id USING max(value) GROUP BY region_id, obs_date
"""
