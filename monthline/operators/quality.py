"""Row-level quality checks per landed batch, verdicts, gates and constraint reports.

A batch is one reply whose status is ``ok`` or ``empty`` and which has no
malformed date; its rows are its dated elements.  All measures are array
expressions over the reply's own elements, so the report needs no shuffle
beyond a join with the small rules table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.values import to_storage_decimal
from monthline.operators.payloads import BATCH_STATUSES, with_clean

NULL_RATIO_LIMIT = 0.05
FULL_PROFILE = ["null_ratio", "duplicate_dates", "value_range", "numeric_type"]
BASIC_PROFILE = ["not_empty", "null_ratio", "duplicate_dates"]
FACTS_A_TASK = 1_000_000


def batch_measures(replies: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per batch with every measure the checks need.

    Rules match by exact ``series_id``; a series without a rule has no range
    check and a minimum of one row, and a NULL bound does not limit.
    """
    batches = with_clean(replies.where(F.col("status").isin(BATCH_STATUSES) & ~F.col("has_malformed")))
    batches = batches.join(rules.select("series_id", "min_rows", "lo", "hi"), "series_id", "left")
    clean = F.col("clean")
    lo, hi = F.col("lo"), F.col("hi")

    def violates(e):
        v = e["value"]
        return v.isNotNull() & ((lo.isNotNull() & (v < lo)) | (hi.isNotNull() & (v > hi)))

    violations = F.filter(clean, violates)
    n_rows = F.size(clean)
    return batches.select(
        "response_id",
        "region_id",
        "series_id",
        "fetched_at",
        "min_rows",
        "lo",
        "hi",
        n_rows.cast("bigint").alias("n_rows"),
        F.size(F.filter(clean, lambda e: e["value"].isNull())).cast("bigint").alias("n_null"),
        (n_rows - F.size(F.array_distinct(F.transform(clean, lambda e: e["obs_date"])))).cast("bigint").alias(
            "n_duplicates"
        ),
        F.size(violations).cast("bigint").alias("n_violations"),
        F.slice(F.transform(violations, lambda e: e["value"]), 1, 3).alias("samples"),
        F.exists(clean, lambda e: e["value"].isNotNull() & to_storage_decimal(e["value"]).isNull()).alias(
            "has_overflow"
        ),
        clean.alias("clean"),
    ).withColumn(
        "null_ratio",
        F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")).otherwise(F.lit(0.0)),
    )


def check_null_ratio(measures: DataFrame) -> DataFrame:
    return measures.select(
        "response_id", "n_rows", "n_null", "null_ratio", (F.col("null_ratio") <= NULL_RATIO_LIMIT).alias("passed")
    )


def check_duplicate_dates(measures: DataFrame) -> DataFrame:
    return measures.select("response_id", "n_duplicates", (F.col("n_duplicates") == 0).alias("passed"))


def check_value_range(measures: DataFrame) -> DataFrame:
    """Batches of series that have a range rule, with violation count and the first three offending values."""
    return measures.where(F.col("lo").isNotNull() | F.col("hi").isNotNull()).select(
        "response_id", "series_id", "lo", "hi", "n_violations", "samples", (F.col("n_violations") == 0).alias("passed")
    )


def check_min_rows(measures: DataFrame) -> DataFrame:
    """Advisory: a batch should hold at least its series' expected row count."""
    min_rows = F.coalesce(F.col("min_rows"), F.lit(1)).cast("int")
    return measures.select(
        "response_id", "series_id", min_rows.alias("min_rows"), "n_rows", (F.col("n_rows") >= min_rows).alias("passed")
    )


def check_not_empty(measures: DataFrame) -> DataFrame:
    return measures.select("response_id", "n_rows", (F.col("n_rows") > 0).alias("passed"))


def quality_report(measures: DataFrame) -> DataFrame:
    """One row per batch and check with its measure, pass flag and severity."""
    min_rows = F.coalesce(F.col("min_rows"), F.lit(1))

    def check(name: str, measure, passed, severity: str = "error"):
        return F.struct(
            F.lit(name).alias("check_name"),
            measure.cast("double").alias("measure"),
            passed.alias("passed"),
            F.lit(severity).alias("severity"),
        )

    checks = F.array(
        check("null_ratio", F.col("null_ratio"), F.col("null_ratio") <= NULL_RATIO_LIMIT),
        check("duplicate_dates", F.col("n_duplicates"), F.col("n_duplicates") == 0),
        check("value_range", F.col("n_violations"), F.col("n_violations") == 0),
        check("min_rows", F.col("n_rows"), F.col("n_rows") >= min_rows, "advisory"),
        check("not_empty", F.col("n_rows"), F.col("n_rows") > 0),
        check("numeric_type", F.lit(None), F.lit(True)),
    )
    return measures.select("response_id", "region_id", "series_id", F.inline(checks))


def verdicts(measures: DataFrame) -> DataFrame:
    """Full profile (scheduled loader) and basic profile (initial load) verdicts per batch."""
    null_ok = F.col("null_ratio") <= NULL_RATIO_LIMIT
    dup_ok = F.col("n_duplicates") == 0
    range_ok = F.col("n_violations") == 0
    return measures.select(
        "response_id",
        "region_id",
        "series_id",
        "n_rows",
        (null_ok & dup_ok & range_ok).alias("full_passed"),
        ((F.col("n_rows") > 0) & null_ok & dup_ok).alias("basic_passed"),
    )


def failed_checks(profile: list[str]):
    """Names of the profile's checks that a batch fails, as an array column."""
    tests = {
        "not_empty": F.col("n_rows") > 0,
        "null_ratio": F.col("null_ratio") <= NULL_RATIO_LIMIT,
        "duplicate_dates": F.col("n_duplicates") == 0,
        "value_range": F.col("n_violations") == 0,
        "numeric_type": F.lit(True),
    }
    return F.filter(
        F.array(*[F.when(~tests[name], F.lit(name)) for name in profile]), lambda x: x.isNotNull()
    )


def quality_gate_skip(measures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows of batches passing the basic profile, and a report of skipped batches.

    Returns ``(kept_rows, skipped)``; ``skipped`` lists each failing batch with
    the names of the checks it failed.
    """
    failed = failed_checks(BASIC_PROFILE)
    tagged = measures.withColumn("failed_checks", failed)
    kept = tagged.where(F.size("failed_checks") == 0).select(
        "response_id", "region_id", "series_id", F.inline("clean")
    ).select("response_id", "pos", "region_id", "series_id", "obs_date", "value")
    skipped = tagged.where(F.size("failed_checks") > 0).select(
        "response_id", "region_id", "series_id", "n_rows", "failed_checks"
    )
    return kept, skipped


def _named(check: str, n):
    return F.struct(F.lit(check).alias("c"), n.cast("bigint").alias("n"))


def check_constraints(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Violations of the declared constraints of the fact and dimension tables.

    Exact replays (same ``observation_id``) are not violations; a key held by
    two ids is.  The dimension checks read the small dimension table only.

    Facts are dealt out by key once, to as many tasks as their number asks for, so
    that a task's memory does not grow with the table.
    """
    ids = series.select("series_id").distinct()
    keys = ["region_id", "series_id", "obs_date"]
    repeated = (
        observations.select(*keys, "observation_id")
        .repartition(observations.count() // FACTS_A_TASK + 1, *keys)
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("repeated_key").alias("check_name"), *keys, "n")
    )
    orphans = (
        observations.join(ids, "series_id", "left_anti")
        .groupBy("series_id")
        .agg(F.count("*").alias("n"))
        .select(
            F.lit("orphan_series").alias("check_name"),
            F.lit(None).cast("string").alias("region_id"),
            "series_id",
            F.lit(None).cast("date").alias("obs_date"),
            "n",
        )
    )
    overlong_id = (
        observations.select("series_id")
        .distinct()
        .where(F.length("series_id") > 20)
        .select(
            F.lit("overlong_id").alias("check_name"),
            F.lit(None).cast("string").alias("region_id"),
            "series_id",
            F.lit(None).cast("date").alias("obs_date"),
            F.length("series_id").cast("bigint").alias("n"),
        )
    )
    dim_checks = F.array(
        F.when(F.col("series_name").isNull(), _named("null_name", F.lit(0))),
        F.when(F.length("series_name") > 100, _named("overlong_name", F.length("series_name"))),
        F.when(F.length("units") > 50, _named("overlong_units", F.length("units"))),
        F.when(F.length("frequency") > 20, _named("overlong_frequency", F.length("frequency"))),
    )
    dim = (
        series.select("series_id", F.explode(F.filter(dim_checks, lambda x: x.isNotNull())).alias("v"))
        .select(
            F.col("v.c").alias("check_name"),
            F.lit(None).cast("string").alias("region_id"),
            "series_id",
            F.lit(None).cast("date").alias("obs_date"),
            F.col("v.n").cast("bigint").alias("n"),
        )
    )
    return repeated.unionByName(orphans).unionByName(overlong_id).unionByName(dim)


def orphan_observations(observations: DataFrame, clean_rows: DataFrame, series: DataFrame) -> DataFrame:
    """Stored and incoming rows whose series is not in the dimension, counted per region and series."""
    ids = series.select("series_id").distinct()

    def count(rows: DataFrame, source: str) -> DataFrame:
        return (
            rows.join(ids, "series_id", "left_anti")
            .groupBy("region_id", "series_id")
            .agg(F.count("*").alias("n_rows"))
            .select(F.lit(source).alias("source"), "region_id", "series_id", "n_rows")
        )

    return count(observations, "stored").unionByName(count(clean_rows, "batch"))


def quarantine(replies: DataFrame, series: DataFrame) -> DataFrame:
    """Every parsed element with its disposition: ``loaded`` or the first reason it is held back.

    Reasons in order: ``missing_date``, ``malformed_date``, ``duplicate_date``,
    ``orphan_series``, ``overflow``.  Apart from a missing date they are
    properties of the whole reply, so all its rows share them.
    """
    known = series.select("series_id").distinct().withColumn("_known", F.lit(True))
    ok = with_clean(replies.where(F.col("status") == "ok")).join(known, "series_id", "left")
    clean = F.coalesce(F.col("clean"), F.array())
    # Reply-level flags are computed before the explode, once per reply.
    per_reply = ok.select(
        "response_id",
        "region_id",
        "series_id",
        "has_malformed",
        (F.size(clean) != F.size(F.array_distinct(F.transform(clean, lambda e: e["obs_date"])))).alias("dup"),
        F.col("_known").isNull().alias("orphan"),
        F.exists(clean, lambda e: e["value"].isNotNull() & to_storage_decimal(e["value"]).isNull()).alias("overflow"),
        "elements",
    )
    flags = per_reply.select(
        "response_id", "region_id", "series_id", "has_malformed", "dup", "orphan", "overflow", F.inline("elements")
    )
    disposition = (
        F.when(F.col("date_status") == "missing", F.lit("missing_date"))
        .when(F.col("has_malformed"), F.lit("malformed_date"))
        .when(F.col("dup"), F.lit("duplicate_date"))
        .when(F.col("orphan"), F.lit("orphan_series"))
        .when(F.col("overflow"), F.lit("overflow"))
        .otherwise(F.lit("loaded"))
    )
    return flags.select(
        "response_id", "pos", "region_id", "series_id", "date_text", "value_text", disposition.alias("disposition")
    )
