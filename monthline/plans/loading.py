"""Store maintenance and loading jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.operators import incremental
from monthline.operators.payloads import parse_replies
from monthline.plans import loaders
from monthline.plans.undo import undo_batches
from monthline.session import run_dir
from monthline.sources.store import Store
from monthline.sources.tables import read_table


def high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return incremental.high_water_marks(read_table(spark, base_dir, "observations"))


def plan_fetch(spark: SparkSession, base_dir: str, lookback_months: int = 0) -> DataFrame:
    return incremental.plan_fetch(
        read_table(spark, base_dir, "observations"),
        read_table(spark, base_dir, "api_responses"),
        read_table(spark, base_dir, "indicator_series"),
        lookback_months,
    )


def collapse_stored_duplicates(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Repair the stored table to one row per key and publish the repaired version."""
    store = Store(spark, store_root or run_dir(spark, "collapse"))
    repaired = incremental.collapse_stored(read_table(spark, base_dir, "observations"))
    return store.publish("observations_repaired", repaired)


def _incremental(spark: SparkSession, base_dir: str) -> loaders.LoadResult:
    root = run_dir(spark, "incremental_load")
    store = Store(spark, f"{root}/store")
    return loaders.incremental_load(
        spark,
        read_table(spark, base_dir, "api_responses"),
        read_table(spark, base_dir, "observations"),
        read_table(spark, base_dir, "indicator_series"),
        read_table(spark, base_dir, "series_rules"),
        store,
        f"{root}/work",
        snapshot_path=f"{root}/snapshot_csv",
    )


def incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the scheduled loader over the landed replies and return the published store."""
    return _incremental(spark, base_dir).observations


def undo_bad_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store once the batches that the loader applied despite values out of range are taken back."""
    root = run_dir(spark, "undo_bad_batches")
    store = Store(spark, f"{root}/store")
    start, responses = read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "api_responses")
    series, rules = read_table(spark, base_dir, "indicator_series"), read_table(spark, base_dir, "series_rules")
    loaded = loaders.incremental_load(spark, responses, start, series, rules, store, f"{root}/load")
    bad = loaded.quality.where("check_name = 'value_range' and not passed")
    return undo_batches(store, bad, responses, start, f"{root}/undo").observations


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and batches the scheduled loader applies, per region and series and in total."""
    root = run_dir(spark, "load_summary")
    replies = loaders.materialize(
        parse_replies(read_table(spark, base_dir, "api_responses")), f"{root}/replies"
    )
    decisions = incremental.batch_decisions(replies, read_table(spark, base_dir, "indicator_series"))
    return incremental.load_summary(decisions)


def revision_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored values that the scheduled loader changes."""
    from monthline.plans.replies import parsed_replies

    replies = parsed_replies(spark, base_dir)
    decisions = incremental.batch_decisions(replies, read_table(spark, base_dir, "indicator_series"))
    batch = incremental.latest_per_key(incremental.applied_rows(decisions))
    start = incremental.collapse_stored(read_table(spark, base_dir, "observations"))
    return incremental.revision_diff(start, batch)


def initial_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full historical load into an empty store, skipping batches failing the basic profile."""
    root = run_dir(spark, "initial_load")
    store = Store(spark, f"{root}/store")
    return loaders.initial_load(
        spark,
        read_table(spark, base_dir, "api_responses"),
        read_table(spark, base_dir, "indicator_series"),
        read_table(spark, base_dir, "series_rules"),
        store,
        f"{root}/work",
    ).observations


# Expected rows stated in SQL (DuckDB dialect) for the tests; tables are views under their names.
SQL_CHECKED = [
    "high_water_marks",
    "plan_fetch",
    "collapse_stored_duplicates",
    "revision_diff",
    "load_summary",
    "load_run_statuses",
]

HIGH_WATER_MARKS_SQL = """
SELECT region_id, series_id, max(obs_date) AS last_date, count(DISTINCT obs_date) AS n_keys
FROM observations GROUP BY region_id, series_id
"""

PLAN_FETCH_SQL = """
WITH pairs AS (
  SELECT region_id, series_id FROM observations
  UNION SELECT region_id, series_id FROM api_responses
),
kept AS (SELECT * FROM pairs WHERE series_id IN (SELECT series_id FROM indicator_series)),
marks AS (SELECT region_id, series_id, max(obs_date) AS last_date FROM observations GROUP BY ALL),
s AS (
  SELECT k.region_id, k.series_id, m.last_date,
         CASE WHEN m.last_date IS NULL THEN DATE '1950-01-01'
              ELSE greatest(CAST(m.last_date + INTERVAL 1 DAY AS DATE), DATE '1950-01-01') END AS start_date
  FROM kept k LEFT JOIN marks m ON m.region_id = k.region_id AND m.series_id = k.series_id
)
SELECT *, strftime(start_date, '%Y-%m-%d') AS start_text FROM s
"""

COLLAPSE_STORED_DUPLICATES_SQL = """
SELECT observation_id, region_id, series_id, obs_date, value, loaded_at, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, series_id, obs_date
                               ORDER BY updated_at DESC, observation_id DESC) AS k
  FROM observations
) WHERE k = 1
"""

# Keys and values the two loaders must end with (ids and run times are not
# stated here; the tests check those as properties).
_APPLIED_SQL = """
WITH clean AS ({clean}),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS copy FROM api_responses) WHERE copy = 1
),
usable AS (
  SELECT DISTINCT response_id FROM ({flagged}) WHERE status = 'ok' AND NOT response_failed
),
per_batch AS (
  SELECT u.response_id, count(c.pos) AS n_rows, count(c.pos) - count(DISTINCT c.obs_date) AS n_dup,
         count(c.pos) FILTER (WHERE c.value IS NULL) AS n_null,
         count(c.pos) FILTER (WHERE abs(c.value) >= 99999999.99995) AS n_overflow
  FROM usable u LEFT JOIN clean c ON c.response_id = u.response_id GROUP BY ALL
),
applied AS (
  SELECT p.*, r.fetched_at, r.region_id, r.series_id, r.requested_start FROM per_batch p JOIN resp r ON r.response_id = p.response_id
  WHERE p.n_dup = 0 AND p.n_overflow = 0 AND r.series_id IN (SELECT series_id FROM indicator_series)
)
"""


def _loader_ctes(extra_filter: str, start: str) -> str:
    from monthline.plans.replies import _ELEMENTS_SQL

    body = _ELEMENTS_SQL.split("WITH ", 1)[1]
    applied = _APPLIED_SQL.format(clean="SELECT * FROM clean", flagged="SELECT * FROM flagged").replace(
        "WITH clean AS (SELECT * FROM clean),", "WITH"
    )
    return (
        "WITH "
        + body
        + f""",
applied_ids AS (
  SELECT * FROM ({applied}
  SELECT * FROM applied) a WHERE {extra_filter}
),
latest AS (
  SELECT c.region_id, c.series_id, c.obs_date, arg_max_null(c.value, (a.fetched_at, a.response_id)) AS value
  FROM clean c JOIN applied_ids a ON a.response_id = c.response_id GROUP BY ALL
),
start AS ({start})
"""
    )


def _loader_sql(extra_filter: str, start: str) -> str:
    return _loader_ctes(extra_filter, start) + """
SELECT coalesce(l.region_id, s.region_id) AS region_id, coalesce(l.series_id, s.series_id) AS series_id,
       coalesce(l.obs_date, s.obs_date) AS obs_date,
       CASE WHEN l.obs_date IS NOT NULL THEN l.value ELSE s.value END AS value
FROM latest l FULL OUTER JOIN start s
  ON s.region_id = l.region_id AND s.series_id = l.series_id AND s.obs_date = l.obs_date
"""


_COLLAPSED_SQL = (
    "SELECT region_id, series_id, obs_date, value FROM (SELECT *, row_number() OVER (PARTITION BY region_id,"
    " series_id, obs_date ORDER BY updated_at DESC, observation_id DESC) AS k FROM observations) WHERE k = 1"
)

REVISION_DIFF_SQL = _loader_ctes("true", _COLLAPSED_SQL) + """
, changed AS (
  SELECT s.region_id, s.series_id, s.obs_date, s.value AS old_value,
         TRY_CAST(CAST(l.value AS VARCHAR) AS DECIMAL(12,4)) AS new_value
  FROM start s JOIN latest l ON s.region_id = l.region_id AND s.series_id = l.series_id AND s.obs_date = l.obs_date
)
SELECT * FROM changed WHERE old_value IS DISTINCT FROM new_value
"""

LOAD_SUMMARY_SQL = _loader_ctes("true", _COLLAPSED_SQL) + """
, per_pair AS (
  SELECT region_id, series_id, sum(n_rows) AS rows_submitted, count(*) AS batches_applied
  FROM applied_ids GROUP BY ALL
)
SELECT * FROM per_pair
UNION ALL
SELECT NULL, NULL, coalesce(sum(rows_submitted), 0), coalesce(sum(batches_applied), 0) FROM per_pair
"""


INCREMENTAL_LOAD_VALUES_SQL = _loader_sql("true", _COLLAPSED_SQL)

UNDO_BAD_BATCHES_VALUES_SQL = _loader_sql(
    "response_id NOT IN (SELECT c.response_id FROM clean c JOIN series_rules r ON r.series_id = c.series_id WHERE c.value < r.lo OR c.value > r.hi)",
    _COLLAPSED_SQL,
)

INITIAL_LOAD_VALUES_SQL = _loader_sql(
    "requested_start = DATE '1950-01-01' AND n_rows > 0 AND n_null <= 0.05 * n_rows",
    "SELECT region_id, series_id, obs_date, CAST(NULL AS DOUBLE) AS value FROM observations WHERE false",
)


def load_run_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the scheduled loader would treat the landed replies: replies and rows per decision and reason."""
    from monthline.plans.replies import parsed_replies

    decisions = incremental.batch_decisions(parsed_replies(spark, base_dir), read_table(spark, base_dir, "indicator_series"))
    return decisions.groupBy("decision", "reason").agg(
        F.count("*").cast("bigint").alias("n_replies"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def initial_load_skipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-history replies the initial load does not apply, with the loader's decision and failed basic checks."""
    from monthline.catalog import START_OF_HISTORY
    from monthline.operators import quality
    from monthline.plans.replies import parsed_replies

    replies = parsed_replies(spark, base_dir).where(
        F.col("requested_start") == F.lit(dt.date.fromisoformat(START_OF_HISTORY))
    )
    measures = quality.batch_measures(replies, read_table(spark, base_dir, "series_rules")).select(
        "response_id", quality.failed_checks(quality.BASIC_PROFILE).alias("failed_checks")
    )
    decisions = incremental.batch_decisions(replies, read_table(spark, base_dir, "indicator_series"))
    joined = decisions.join(measures, "response_id", "left")
    failed = F.coalesce(F.col("failed_checks"), F.array().cast("array<string>"))
    return joined.where((F.col("decision") != "loaded") | (F.size(failed) > 0)).select(
        "response_id", "region_id", "series_id", "decision", "reason", "n_rows", failed.alias("failed_checks")
    )


LOAD_RUN_STATUSES_SQL = _loader_ctes("true", _COLLAPSED_SQL) + """
, usable_ids AS (SELECT DISTINCT response_id FROM flagged WHERE status = 'ok' AND NOT response_failed),
malformed_ids AS (SELECT DISTINCT response_id FROM flagged WHERE response_failed),
per_reply AS (
  SELECT st.response_id,
    CASE WHEN st.status NOT IN ('ok', 'empty') OR m.response_id IS NOT NULL THEN 'unusable'
         WHEN st.status = 'empty' THEN 'empty'
         WHEN a.response_id IS NOT NULL THEN 'loaded'
         ELSE 'rejected' END AS decision,
    CASE WHEN m.response_id IS NOT NULL AND st.status = 'ok' THEN 'malformed_date'
         WHEN st.status NOT IN ('ok', 'empty') THEN st.status
         WHEN st.status = 'empty' THEN 'empty'
         WHEN pb.n_dup > 0 THEN 'duplicate_date'
         WHEN st.series_id NOT IN (SELECT series_id FROM indicator_series) THEN 'orphan_series'
         WHEN pb.n_overflow > 0 THEN 'overflow' END AS reason,
    coalesce(pb.n_rows, 0) AS n_rows
  FROM st
  LEFT JOIN malformed_ids m ON m.response_id = st.response_id
  LEFT JOIN applied_ids a ON a.response_id = st.response_id
  LEFT JOIN (SELECT response_id, count(pos) AS n_rows, count(pos) - count(DISTINCT obs_date) AS n_dup,
                    count(pos) FILTER (WHERE abs(value) >= 99999999.99995) AS n_overflow
             FROM clean GROUP BY response_id) pb ON pb.response_id = st.response_id
)
SELECT decision, reason, count(*) AS n_replies, sum(n_rows) AS n_rows FROM per_reply GROUP BY ALL
"""
