"""Landed replies: status, parsing, cleaning, quality checks and quarantine."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.operators import incremental, payloads, quality
from monthline.operators import profile as prof
from monthline.session import run_dir
from monthline.sources.tables import read_table

log = logging.getLogger(__name__)


def parsed_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed, de-duplicated replies (one row per response id), written once and read back.

    Every check reads the parsed replies, often behind a filter on the status.
    Without a written table Spark would push such filters into the parsing
    projection and parse the same JSON again for each predicate; reading the
    written table parses each reply exactly once.
    """
    parsed = payloads.parse_replies(read_table(spark, base_dir, "api_responses"))
    path = f"{run_dir(spark, 'replies')}/parsed"
    parsed.write.parquet(path)
    return spark.read.parquet(path)


def _measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.batch_measures(parsed_replies(spark, base_dir), read_table(spark, base_dir, "series_rules"))


def validate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every distinct landed reply before any row is read from it.

    No filter follows the parse here, so the parsed replies need not be written first.
    """
    return payloads.validate_payloads(payloads.parse_replies(read_table(spark, base_dir, "api_responses")))


def parse_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of every usable reply: raw date and value text and position."""
    return payloads.parse_payloads(parsed_replies(spark, base_dir))


def coerce_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw value text next to the number it parses to (NULL for junk and the missing marker)."""
    return payloads.coerce_value(parsed_replies(spark, base_dir))


def parse_obs_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw date text with its status, the parsed date and whether its reply fails."""
    return payloads.parse_obs_date(parsed_replies(spark, base_dir))


def to_storage_decimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean values rounded to the stored decimal, with an overflow flag."""
    return payloads.storage_values(parsed_replies(spark, base_dir))


def clean_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed long rows from usable replies: one per dated element."""
    return payloads.clean_observations(parsed_replies(spark, base_dir))


def since_start_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows dated on or after their reply's requested start."""
    return payloads.since_start_date(parsed_replies(spark, base_dir))


def dedupe_batch_keep_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows with repeated dates reduced to the last element per date."""
    return payloads.dedupe_batch_keep_last(parsed_replies(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row-level check per batch with measure, pass flag and severity."""
    return quality.quality_report(_measures(spark, base_dir))


def quality_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-profile and basic-profile verdicts per batch."""
    return quality.verdicts(_measures(spark, base_dir))


def check_null_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing values per batch; above 5% fails."""
    return quality.check_null_ratio(_measures(spark, base_dir))


def check_duplicate_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows beyond the first for each date per batch; any fails."""
    return quality.check_duplicate_dates(_measures(spark, base_dir))


def check_value_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the series' inclusive range per batch, with the first three samples."""
    return quality.check_value_range(_measures(spark, base_dir))


def check_min_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advisory check of a batch's row count against its series' expected minimum."""
    return quality.check_min_rows(_measures(spark, base_dir))


def check_not_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fails a batch without clean rows."""
    return quality.check_not_empty(_measures(spark, base_dir))


def quality_gate_skip(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Clean rows of batches passing the basic profile.

    The skipped batches, each with the checks it failed, are written as a
    table (under the run folder unless ``report_path`` is given), logged as a
    count and registered as the view ``skipped_batches``.
    """
    kept, skipped = quality.quality_gate_skip(_measures(spark, base_dir))
    path = report_path or f"{run_dir(spark, 'quality-gate')}/skipped"
    skipped.write.parquet(path)
    report = spark.read.parquet(path)
    log.info("quality gate: %d batches skipped (report in %s)", report.count(), path)
    report.createOrReplaceTempView("skipped_batches")
    return kept


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the fact and dimension tables' declared constraints."""
    return quality.check_constraints(
        read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "indicator_series")
    )


def orphan_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored and incoming rows whose series is not in the dimension, per region and series."""
    return quality.orphan_observations(
        read_table(spark, base_dir, "observations"),
        payloads.clean_observations(parsed_replies(spark, base_dir)),
        read_table(spark, base_dir, "indicator_series"),
    )


def quarantine_bad_rows(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every parsed element with its disposition; held-back rows are also written to their own table."""
    routed = quality.quarantine(parsed_replies(spark, base_dir), read_table(spark, base_dir, "indicator_series"))
    path = quarantine_path or f"{run_dir(spark, 'quarantine')}/quarantined"
    routed.where(F.col("disposition") != "loaded").write.parquet(path)
    return routed


def response_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply outcomes per region and series and the latest reply's status.

    Only statuses are needed and nothing filters on them before the aggregate.
    """
    raw = read_table(spark, base_dir, "api_responses").dropDuplicates(["response_id"])
    return prof.response_status_summary(payloads.reply_status(raw))


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming rows at or before their pair's stored last date: revisions and filled holes."""
    return incremental.late_rows_report(
        payloads.clean_observations(parsed_replies(spark, base_dir)), read_table(spark, base_dir, "observations")
    )


# Expected rows stated in SQL (DuckDB dialect) for the tests; tables are views under their names.
SQL_CHECKED = [
    "validate_payloads",
    "parse_payloads",
    "coerce_value",
    "parse_obs_date",
    "clean_observations",
    "since_start_date",
    "dedupe_batch_keep_last",
    "quality_verdict",
    "check_null_ratio",
    "check_duplicate_dates",
    "check_value_range",
    "check_min_rows",
    "check_not_empty",
    "quality_gate_skip",
    "orphan_observations",
    "response_status_summary",
    "to_storage_decimal",
    "quarantine_bad_rows",
    "late_rows_report",
    "quality_report",
    "check_constraints",
]

_STATUS_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS copy FROM api_responses) WHERE copy = 1
),
st AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(body, '$.observations') IS DISTINCT FROM 'ARRAY' THEN 'no_observations'
         WHEN json_array_length(body, '$.observations') = 0 THEN 'empty'
         ELSE 'ok' END AS status
  FROM r
)
"""

VALIDATE_PAYLOADS_SQL = (
    _STATUS_SQL
    + """
SELECT response_id, region_id, series_id, http_status, status,
       CASE WHEN status IN ('ok', 'empty') THEN CAST(json_array_length(body, '$.observations') AS INTEGER) END AS n_elements,
       error
FROM st
"""
)

_ELEMENTS_SQL = (
    _STATUS_SQL
    + r""",
arr AS (
  SELECT response_id, region_id, series_id, requested_start, status,
         json_extract(body, '$.observations[*]') AS els
  FROM st WHERE status IN ('ok', 'empty')
),
el AS (
  SELECT response_id, region_id, series_id, requested_start, status,
         unnest(els) AS e, unnest(range(len(els))) AS pos
  FROM arr
),
raw AS (
  SELECT response_id, CAST(pos AS INTEGER) AS pos, region_id, series_id, requested_start, status,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.date') END AS date_text,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.value') END AS value_text
  FROM el
),
typed AS (
  SELECT *,
    CASE WHEN date_text IS NULL OR date_text = '' THEN 'missing'
         WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(date_text, '%Y-%m-%d') IS NOT NULL THEN 'ok'
         ELSE 'malformed' END AS date_status,
    CASE WHEN regexp_full_match(trim(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS DOUBLE) END AS value
  FROM raw
),
flagged AS (
  SELECT *, CASE WHEN date_status = 'ok' THEN CAST(date_text AS DATE) END AS obs_date,
         bool_or(date_status = 'malformed') OVER (PARTITION BY response_id) AS response_failed
  FROM typed
),
clean AS (
  SELECT response_id, pos, region_id, series_id, obs_date, value, requested_start
  FROM flagged WHERE status = 'ok' AND NOT response_failed AND date_status = 'ok'
),
batches AS (
  SELECT response_id, region_id, series_id FROM st
  WHERE status IN ('ok', 'empty')
    AND response_id NOT IN (SELECT response_id FROM flagged WHERE response_failed)
),
measures AS (
  SELECT b.response_id, b.region_id, b.series_id, rl.min_rows, rl.lo, rl.hi,
         count(c.pos) AS n_rows,
         count(c.pos) FILTER (WHERE c.value IS NULL) AS n_null,
         count(c.pos) - count(DISTINCT c.obs_date) AS n_duplicates,
         count(c.pos) FILTER (WHERE c.value < rl.lo OR c.value > rl.hi) AS n_violations,
         list(c.value ORDER BY c.pos) FILTER (WHERE c.value < rl.lo OR c.value > rl.hi) AS viol
  FROM batches b
  LEFT JOIN clean c ON c.response_id = b.response_id
  LEFT JOIN series_rules rl ON rl.series_id = b.series_id
  GROUP BY ALL
),
m AS (
  SELECT *, CASE WHEN n_rows = 0 THEN 0.0 ELSE n_null / n_rows END AS null_ratio FROM measures
)
"""
)

PARSE_PAYLOADS_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, pos, region_id, series_id, date_text, value_text FROM raw WHERE status = 'ok'
"""
)

COERCE_VALUE_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, pos, value_text, value FROM typed WHERE status = 'ok'
"""
)

PARSE_OBS_DATE_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, pos, date_text, date_status, obs_date, response_failed FROM flagged WHERE status = 'ok'
"""
)

CLEAN_OBSERVATIONS_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, pos, region_id, series_id, obs_date, value FROM clean
"""
)

SINCE_START_DATE_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, pos, region_id, series_id, obs_date, value FROM clean WHERE obs_date >= requested_start
"""
)

DEDUPE_BATCH_KEEP_LAST_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, obs_date, pos, region_id, series_id, value
FROM (SELECT *, row_number() OVER (PARTITION BY response_id, obs_date ORDER BY pos DESC) AS k FROM clean)
WHERE k = 1
"""
)

QUALITY_VERDICT_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, region_id, series_id, n_rows,
       null_ratio <= 0.05 AND n_duplicates = 0 AND n_violations = 0 AS full_passed,
       n_rows > 0 AND null_ratio <= 0.05 AND n_duplicates = 0 AS basic_passed
FROM m
"""
)

CHECK_NULL_RATIO_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, n_rows, n_null, null_ratio, null_ratio <= 0.05 AS passed FROM m
"""
)

CHECK_DUPLICATE_DATES_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, n_duplicates, n_duplicates = 0 AS passed FROM m
"""
)

CHECK_VALUE_RANGE_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, series_id, lo, hi, n_violations, coalesce(viol[1:3], []) AS samples, n_violations = 0 AS passed
FROM m WHERE lo IS NOT NULL OR hi IS NOT NULL
"""
)

CHECK_MIN_ROWS_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, series_id, coalesce(min_rows, 1) AS min_rows, n_rows, n_rows >= coalesce(min_rows, 1) AS passed
FROM m
"""
)

CHECK_NOT_EMPTY_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, n_rows, n_rows > 0 AS passed FROM m
"""
)

QUALITY_GATE_SKIP_SQL = (
    _ELEMENTS_SQL
    + """
SELECT c.response_id, c.pos, c.region_id, c.series_id, c.obs_date, c.value
FROM clean c JOIN m ON m.response_id = c.response_id
WHERE m.n_rows > 0 AND m.null_ratio <= 0.05 AND m.n_duplicates = 0
"""
)

ORPHAN_OBSERVATIONS_SQL = (
    _ELEMENTS_SQL
    + """
SELECT 'stored' AS source, region_id, series_id, count(*) AS n_rows FROM observations
WHERE series_id NOT IN (SELECT series_id FROM indicator_series) GROUP BY ALL
UNION ALL
SELECT 'batch', region_id, series_id, count(*) FROM clean
WHERE series_id NOT IN (SELECT series_id FROM indicator_series) GROUP BY ALL
"""
)

RESPONSE_STATUS_SUMMARY_SQL = (
    _STATUS_SQL
    + """
SELECT region_id, series_id, count(*) AS n_responses,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status IN ('no_body', 'not_json', 'not_object', 'no_observations')) AS n_failed,
       max(fetched_at) AS last_fetched_at,
       arg_max(status, (fetched_at, response_id)) AS last_status
FROM st GROUP BY ALL
"""
)

TO_STORAGE_DECIMAL_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, pos, value, TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(12,4)) AS stored,
       TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(12,4)) IS NULL AS overflow
FROM clean WHERE value IS NOT NULL
"""
)

QUARANTINE_BAD_ROWS_SQL = (
    _ELEMENTS_SQL
    + """
, per_reply AS (
  SELECT response_id,
         count(*) FILTER (WHERE date_status = 'ok') <> count(DISTINCT obs_date) FILTER (WHERE date_status = 'ok') AS dup,
         bool_or(date_status = 'ok' AND value IS NOT NULL
                 AND TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(12,4)) IS NULL) AS overflow
  FROM flagged WHERE status = 'ok' GROUP BY response_id
)
SELECT f.response_id, f.pos, f.region_id, f.series_id, f.date_text, f.value_text,
       CASE WHEN f.date_status = 'missing' THEN 'missing_date'
            WHEN f.response_failed THEN 'malformed_date'
            WHEN p.dup THEN 'duplicate_date'
            WHEN f.series_id NOT IN (SELECT series_id FROM indicator_series) THEN 'orphan_series'
            WHEN p.overflow THEN 'overflow'
            ELSE 'loaded' END AS disposition
FROM flagged f JOIN per_reply p ON p.response_id = f.response_id
WHERE f.status = 'ok'
"""
)

LATE_ROWS_REPORT_SQL = (
    _ELEMENTS_SQL
    + """
, marks AS (SELECT region_id, series_id, max(obs_date) AS last_date FROM observations GROUP BY ALL),
stored AS (
  SELECT region_id, series_id, obs_date, CAST(value AS DOUBLE) AS stored_value FROM (
    SELECT *, row_number() OVER (PARTITION BY region_id, series_id, obs_date
                                 ORDER BY updated_at DESC, observation_id DESC) AS k
    FROM observations) WHERE k = 1
),
late AS (
  SELECT c.* FROM clean c JOIN marks m ON m.region_id = c.region_id AND m.series_id = c.series_id
  WHERE c.obs_date <= m.last_date
)
SELECT l.response_id, l.pos, l.region_id, l.series_id, l.obs_date, l.value, s.stored_value,
       s.obs_date IS NULL AS is_new_key,
       coalesce(s.obs_date IS NULL
                OR ((l.value IS NULL) <> (s.stored_value IS NULL))
                OR (l.value IS NOT NULL AND s.stored_value IS NOT NULL
                    AND CAST(TRY_CAST(CAST(l.value AS VARCHAR) AS DECIMAL(12,4)) AS DOUBLE) <> s.stored_value), true) AS changed
FROM late l LEFT JOIN stored s ON s.region_id = l.region_id AND s.series_id = l.series_id AND s.obs_date = l.obs_date
"""
)

QUALITY_REPORT_SQL = (
    _ELEMENTS_SQL
    + """
SELECT response_id, region_id, series_id, 'null_ratio' AS check_name, null_ratio AS measure,
       null_ratio <= 0.05 AS passed, 'error' AS severity FROM m
UNION ALL SELECT response_id, region_id, series_id, 'duplicate_dates', n_duplicates, n_duplicates = 0, 'error' FROM m
UNION ALL SELECT response_id, region_id, series_id, 'value_range', n_violations, n_violations = 0, 'error' FROM m
UNION ALL SELECT response_id, region_id, series_id, 'min_rows', n_rows, n_rows >= coalesce(min_rows, 1), 'advisory' FROM m
UNION ALL SELECT response_id, region_id, series_id, 'not_empty', n_rows, n_rows > 0, 'error' FROM m
UNION ALL SELECT response_id, region_id, series_id, 'numeric_type', NULL, true, 'error' FROM m
"""
)

CHECK_CONSTRAINTS_SQL = """
SELECT 'repeated_key' AS check_name, region_id, series_id, obs_date, count(DISTINCT observation_id) AS n
FROM observations GROUP BY region_id, series_id, obs_date HAVING count(DISTINCT observation_id) > 1
UNION ALL
SELECT 'orphan_series', NULL, series_id, NULL, count(*) FROM observations
WHERE series_id NOT IN (SELECT series_id FROM indicator_series WHERE series_id IS NOT NULL) GROUP BY series_id
UNION ALL
SELECT DISTINCT 'overlong_id', NULL, series_id, NULL, length(series_id) FROM observations WHERE length(series_id) > 20
UNION ALL SELECT 'null_name', NULL, series_id, NULL, 0 FROM indicator_series WHERE series_name IS NULL
UNION ALL SELECT 'overlong_name', NULL, series_id, NULL, length(series_name) FROM indicator_series WHERE length(series_name) > 100
UNION ALL SELECT 'overlong_units', NULL, series_id, NULL, length(units) FROM indicator_series WHERE length(units) > 50
UNION ALL SELECT 'overlong_frequency', NULL, series_id, NULL, length(frequency) FROM indicator_series WHERE length(frequency) > 20
"""
