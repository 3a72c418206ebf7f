"""Coverage, gap, freshness and distribution profiles of the stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from monthline.operators import profile
from monthline.sources.tables import read_table


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.series_coverage(
        read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "indicator_series")
    )


def gap_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.gap_months(
        read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "indicator_series")
    )


def freshness_report(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 7, 8)) -> DataFrame:
    return profile.freshness_report(read_table(spark, base_dir, "observations"), as_of)


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_value_quantiles(read_table(spark, base_dir, "observations"))


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_distinct_keys(read_table(spark, base_dir, "observations"))


# Expected rows stated in SQL (DuckDB dialect) for the tests; tables are views under their names.
SQL_CHECKED = ["series_coverage", "gap_months", "freshness_report"]

_MONTHLY_SQL = "SELECT series_id FROM indicator_series WHERE lower(trim(frequency)) = 'monthly'"

SERIES_COVERAGE_SQL = f"""
WITH cells AS (
  SELECT region_id, series_id, obs_date, max(value) AS value FROM observations GROUP BY ALL
),
p AS (
  SELECT region_id, series_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
         count(*) AS n_keys, count(*) FILTER (WHERE value IS NULL) AS n_null,
         count(*) FILTER (WHERE day(obs_date) = 1) AS n_starts
  FROM cells GROUP BY ALL
),
months AS (
  SELECT p.region_id, p.series_id, count(m.d) AS n_months
  FROM p, LATERAL (
    SELECT unnest(generate_series(date_trunc('month', p.first_date), p.last_date, INTERVAL 1 MONTH)) AS d
  ) m
  WHERE m.d >= p.first_date
  GROUP BY ALL
)
SELECT p.region_id, p.series_id, p.first_date, p.last_date, p.n_keys, p.n_null,
       CASE WHEN p.series_id IN ({_MONTHLY_SQL}) THEN coalesce(m.n_months, 0) - p.n_starts END AS n_absent_months
FROM p LEFT JOIN months m ON m.region_id = p.region_id AND m.series_id = p.series_id
"""

GAP_MONTHS_SQL = f"""
WITH k AS (
  SELECT DISTINCT region_id, series_id, obs_date FROM observations WHERE series_id IN ({_MONTHLY_SQL})
),
span AS (SELECT region_id, series_id, min(obs_date) AS lo, max(obs_date) AS hi FROM k GROUP BY ALL),
cand AS (
  SELECT s.region_id, s.series_id, CAST(m.d AS DATE) AS missing_date
  FROM span s, LATERAL (
    SELECT unnest(generate_series(date_trunc('month', s.lo), s.hi, INTERVAL 1 MONTH)) AS d
  ) m
  WHERE m.d > s.lo AND m.d < s.hi
)
SELECT c.* FROM cand c
WHERE NOT EXISTS (
  SELECT 1 FROM k WHERE k.region_id = c.region_id AND k.series_id = c.series_id AND k.obs_date = c.missing_date
)
"""

FRESHNESS_REPORT_SQL = """
SELECT region_id, series_id, max(obs_date) AS last_date,
       CAST((2026 * 12 + 7) - (year(max(obs_date)) * 12 + month(max(obs_date))) AS INTEGER) AS months_behind
FROM observations GROUP BY ALL
"""
