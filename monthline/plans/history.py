"""Past and source values of the stored observations over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from monthline.operators import history
from monthline.operators.incremental import batch_decisions
from monthline.plans.loaders import materialize
from monthline.plans.loading import _COLLAPSED_SQL, _loader_ctes
from monthline.plans.replies import parsed_replies
from monthline.session import run_dir
from monthline.sources.tables import read_table


def _decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_decisions(parsed_replies(spark, base_dir), read_table(spark, base_dir, "indicator_series"))


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value each observation has had, with the time from which and until which it was current."""
    return history.revision_history(read_table(spark, base_dir, "observations"), _decisions(spark, base_dir))


def reconcile_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations that the store and the source's newest full history do not agree on."""
    return history.reconcile_store(read_table(spark, base_dir, "observations"), _decisions(spark, base_dir))


def dashboard_as_of(spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2026, 8, 1)) -> DataFrame:
    """The dashboard as it stood at a moment, marking the rows that have changed since."""
    versions = materialize(revision_history(spark, base_dir), f"{run_dir(spark, 'as-of')}/versions")
    return history.dashboard_as_of(versions, as_of)


# Expected rows stated in SQL (DuckDB dialect) for the tests; tables are views under their names.
SQL_CHECKED = ["revision_history", "reconcile_store"]

_STORED_AT = _COLLAPSED_SQL.replace("obs_date, value FROM", "obs_date, value, updated_at FROM", 1)

REVISION_HISTORY_SQL = _loader_ctes("true", _STORED_AT) + """
, every_value AS (
  SELECT region_id, series_id, obs_date, CAST(value AS DECIMAL(12,4)) AS value, updated_at AS since, 0 AS source, 0 AS response_id FROM start
  UNION ALL
  SELECT c.region_id, c.series_id, c.obs_date, TRY_CAST(CAST(c.value AS VARCHAR) AS DECIMAL(12,4)), a.fetched_at, 1, a.response_id
  FROM clean c JOIN applied_ids a ON a.response_id = c.response_id
),
steps AS (
  SELECT *, row_number() OVER w AS place, lag(value) OVER w AS before FROM every_value
  WINDOW w AS (PARTITION BY region_id, series_id, obs_date ORDER BY source, since, response_id)
),
kept AS (SELECT * FROM steps WHERE place = 1 OR value IS DISTINCT FROM before)
SELECT region_id, series_id, obs_date, row_number() OVER w AS version, value, since AS valid_from, lead(since) OVER w AS valid_to
FROM kept WINDOW w AS (PARTITION BY region_id, series_id, obs_date ORDER BY place)
"""

RECONCILE_STORE_SQL = _loader_ctes("requested_start = DATE '1950-01-01' AND n_rows > 0", _COLLAPSED_SQL) + """
, newest AS (
  SELECT region_id, series_id, arg_max(response_id, (fetched_at, response_id)) AS response_id FROM applied_ids GROUP BY ALL
),
source AS (
  SELECT c.region_id, c.series_id, c.obs_date, TRY_CAST(CAST(c.value AS VARCHAR) AS DECIMAL(12,4)) AS value
  FROM clean c JOIN newest n ON n.response_id = c.response_id
),
stored AS (SELECT s.* FROM start s JOIN newest n ON n.region_id = s.region_id AND n.series_id = s.series_id)
SELECT coalesce(a.region_id, b.region_id) AS region_id, coalesce(a.series_id, b.series_id) AS series_id, coalesce(a.obs_date, b.obs_date) AS obs_date,
       CASE WHEN b.obs_date IS NULL THEN 'missing' WHEN a.obs_date IS NULL THEN 'withdrawn' ELSE 'changed' END AS difference,
       a.value AS source_value, b.value AS stored_value
FROM source a FULL JOIN stored b ON a.region_id = b.region_id AND a.series_id = b.series_id AND a.obs_date = b.obs_date
WHERE a.obs_date IS NULL OR b.obs_date IS NULL OR a.value IS DISTINCT FROM b.value
"""
