"""Policy, recessions and regions, from the dashboard table over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthline.operators import insight, regions
from monthline.operators.wide import dashboard_view
from monthline.plans.dashboard import DASHBOARD_VIEW_SQL, FLAG_EPISODES_SQL
from monthline.session import run_dir
from monthline.sources.tables import read_table


def _view(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard_view(read_table(spark, base_dir, "observations"))


def region_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's indicators for every region together with all regions below it."""
    members = regions.region_members(read_table(spark, base_dir, "regions"), run_dir(spark, "members"))
    return regions.region_rollup(_view(spark, base_dir), members)


def policy_lag_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether changes of the policy rate come before changes of unemployment and inflation, by months between them."""
    return insight.policy_lag_effects(_view(spark, base_dir))


def recession_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each recession did to the policy rate, inflation and unemployment."""
    return insight.recession_profile(_view(spark, base_dir))


def mandate_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far inflation and unemployment lay from 2 % and 4 %, per region and year."""
    return insight.mandate_scorecard(_view(spark, base_dir))


def similar_past_months(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The past months most like each region's present, and what the year after them brought."""
    return insight.similar_past_months(_view(spark, base_dir), k)


def suspect_values(spark: SparkSession, base_dir: str, factor: int = 20) -> DataFrame:
    """Stored values that are probably corrupt, whether or not their series' range lets them through."""
    return insight.suspect_values(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "series_rules"), factor)


# Expected rows stated in SQL (DuckDB dialect) for the tests; tables are views under their names.
SQL_CHECKED = ["region_rollup", "policy_lag_effects", "recession_profile", "mandate_scorecard", "similar_past_months", "suspect_values"]


def _mean_sql(column: str, places: int, target: int = 0) -> str:
    """The exact mean less a target in hundredths, rounded half away from zero, in whole numbers."""
    unit = 10**places
    n = f"CAST(count({column}) AS HUGEINT)"
    total = f"(CAST(sum({column}) * {unit} AS HUGEINT) - {target * unit} * {n})"
    return f"CASE WHEN count({column}) > 0 THEN sign({total}) * ((200 * abs({total}) + {unit} * {n}) // (2 * {unit} * {n})) / 100 END"


REGION_ROLLUP_SQL = f"""
WITH RECURSIVE members AS (
  SELECT region_id, region_id AS member_id FROM regions
  UNION
  SELECT p.region_id, m.member_id FROM members m JOIN regions r ON r.region_id = m.region_id JOIN regions p ON p.region_id = r.parent_id
),
v AS ({DASHBOARD_VIEW_SQL})
SELECT m.region_id, v.obs_date, count(*) AS n_members, count(*) FILTER (WHERE is_recession = 1) AS n_in_recession,
       {_mean_sql("fed_funds_rate", 4)} AS fed_funds_rate, {_mean_sql("cpi_yoy", 2)} AS cpi_yoy, {_mean_sql("unemployment", 4)} AS unemployment
FROM members m JOIN v ON v.region_id = m.member_id GROUP BY m.region_id, v.obs_date
"""


def _same_day_sql(later: str, earlier: str, months: str) -> str:
    """The same day of the month, that many calendar months apart."""
    number = lambda x: f"(12 * year({x}) + month({x}))"
    return f"{number(later)} = {number(earlier)} + {months} AND day({later}) = day({earlier})"


POLICY_LAG_EFFECTS_SQL = f"""
WITH v AS MATERIALIZED ({DASHBOARD_VIEW_SQL}),
changes AS (
  SELECT v.*, v.fed_funds_rate - b.fed_funds_rate AS r FROM v
  LEFT JOIN v b ON b.region_id = v.region_id AND {_same_day_sql("v.obs_date", "b.obs_date", "12")}
),
pairs AS (
  SELECT c.region_id, k.lag_months, c.r, o.unemployment - c.unemployment AS u, o.cpi_yoy - c.cpi_yoy AS i
  FROM changes c CROSS JOIN (SELECT unnest(range(1, 25)) AS lag_months) k
  LEFT JOIN v o ON o.region_id = c.region_id AND {_same_day_sql("o.obs_date", "c.obs_date", "k.lag_months")}
)
SELECT region_id, lag_months, count(r + u) AS n_unemployment,
       CASE WHEN count(r + u) >= 3 AND count(DISTINCT r) FILTER (WHERE u IS NOT NULL) > 1 AND count(DISTINCT u) FILTER (WHERE r IS NOT NULL) > 1
            THEN corr(r, u) END AS corr_unemployment,
       count(r + i) AS n_inflation,
       CASE WHEN count(r + i) >= 3 AND count(DISTINCT r) FILTER (WHERE i IS NOT NULL) > 1 AND count(DISTINCT i) FILTER (WHERE r IS NOT NULL) > 1
            THEN corr(r, i) END AS corr_inflation
FROM pairs GROUP BY region_id, lag_months
"""

RECESSION_PROFILE_SQL = f"""
WITH e AS ({FLAG_EPISODES_SQL}), w AS ({DASHBOARD_VIEW_SQL})
SELECT e.region_id, e.start_date, e.end_date, b.fed_funds_rate - a.fed_funds_rate AS rate_change, b.cpi_yoy - a.cpi_yoy AS inflation_change,
       b.unemployment - a.unemployment AS unemployment_change, max(w.unemployment) AS unemployment_peak,
       arg_min(w.obs_date, (-w.unemployment, w.obs_date)) FILTER (WHERE w.unemployment IS NOT NULL) AS peak_date
FROM e JOIN w a ON a.region_id = e.region_id AND a.obs_date = e.start_date
JOIN w b ON b.region_id = e.region_id AND b.obs_date = e.end_date
JOIN w ON w.region_id = e.region_id AND w.obs_date BETWEEN e.start_date AND e.end_date
GROUP BY ALL
"""

MANDATE_SCORECARD_SQL = f"""
SELECT region_id, year(obs_date) AS year, count(*) AS n_rows,
       {_mean_sql("cpi_yoy", 2, 2)} AS inflation_gap, {_mean_sql("unemployment", 4, 4)} AS unemployment_gap,
       count(*) FILTER (WHERE cpi_yoy > 2) AS n_inflation_above, count(*) FILTER (WHERE unemployment > 4) AS n_unemployment_above,
       count(*) FILTER (WHERE cpi_yoy > 2 AND unemployment > 4) AS n_both_above
FROM ({DASHBOARD_VIEW_SQL}) WHERE cpi_yoy IS NOT NULL AND unemployment IS NOT NULL GROUP BY ALL
"""

SIMILAR_PAST_MONTHS_SQL = f"""
WITH v AS MATERIALIZED ({DASHBOARD_VIEW_SQL}),
known AS (SELECT * FROM v WHERE fed_funds_rate IS NOT NULL AND cpi_yoy IS NOT NULL AND unemployment IS NOT NULL),
latest AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY obs_date DESC) = 1),
apart AS (
  SELECT k.*, n.obs_date AS now_date,
         CAST((k.fed_funds_rate - n.fed_funds_rate) * 10000 AS HUGEINT) ** 2 + CAST((k.cpi_yoy - n.cpi_yoy) * 10000 AS HUGEINT) ** 2
         + CAST((k.unemployment - n.unemployment) * 10000 AS HUGEINT) ** 2 AS square
  FROM known k JOIN latest n ON n.region_id = k.region_id
  WHERE 32 * (12 * year(k.obs_date) + month(k.obs_date) + 12) + day(k.obs_date) <= 32 * (12 * year(n.obs_date) + month(n.obs_date)) + day(n.obs_date)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY square, obs_date DESC) AS rank FROM apart)
SELECT r.region_id, r.rank, r.now_date, r.obs_date, sqrt(r.square) / 10000 AS distance, o.fed_funds_rate - r.fed_funds_rate AS rate_change,
       o.cpi_yoy - r.cpi_yoy AS inflation_change, o.unemployment - r.unemployment AS unemployment_change
FROM ranked r LEFT JOIN v o ON o.region_id = r.region_id AND {_same_day_sql("o.obs_date", "r.obs_date", "12")} WHERE r.rank <= 10
"""

SUSPECT_VALUES_SQL = """
WITH cells AS (
  SELECT region_id, series_id, obs_date, max(value) AS value FROM observations GROUP BY ALL HAVING max(value) IS NOT NULL
),
near AS (
  SELECT *, lag(value) OVER w AS previous_value, lead(value) OVER w AS next_value FROM cells
  WINDOW w AS (PARTITION BY region_id, series_id ORDER BY obs_date)
),
typical AS (
  SELECT region_id, series_id, quantile_cont(CAST(abs(value - previous_value) * 10000 AS DOUBLE), 0.5) / 10000 AS typical_change
  FROM near WHERE previous_value IS NOT NULL GROUP BY ALL
),
judged AS (
  SELECT n.*, t.typical_change, round(200000 * t.typical_change) AS most FROM near n
  JOIN typical t ON t.region_id = n.region_id AND t.series_id = n.series_id WHERE t.typical_change > 0
)
SELECT j.region_id, j.series_id, j.obs_date, j.value, j.previous_value, j.next_value, j.typical_change,
       coalesce(j.value >= r.lo, true) AND coalesce(j.value <= r.hi, true) AS in_range
FROM judged j LEFT JOIN series_rules r ON r.series_id = j.series_id
WHERE (coalesce((value - previous_value) * 10000 > most, true) AND coalesce((value - next_value) * 10000 > most, true))
   OR (coalesce((previous_value - value) * 10000 > most, true) AND coalesce((next_value - value) * 10000 > most, true))
"""
