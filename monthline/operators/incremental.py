"""Incremental loading: resume points, batch decisions, the upsert and what it changes.

The stored table is keyed by ``(region_id, series_id, obs_date)``.  A batch
(one reply's clean rows) is applied or not as a whole; applied batches are
ordered by ``(fetched_at, response_id)`` and the last one holding a key sets
its value.  That order is computed with one grouped ``max_by`` per key, not
with a loop over batches, so all batches of a run merge in one pass.

The merge shuffles no stored row twice, and most not at all: stored rows of
regions and series that are not in the batch pass through unchanged.  The others
meet the batch in one exchange by year, region and series, in which the result
can be written as it is.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.catalog import START_OF_HISTORY, STORE_COLUMNS
from monthline.functions.values import iso_text, to_storage_decimal
from monthline.operators.payloads import BATCH_STATUSES, keep_last_per_date, with_clean

KEY = ["region_id", "series_id", "obs_date"]
PAIR = ["region_id", "series_id"]
ID_BUCKETS = 4096
PAIR_SLOTS = 2**20
# Provenance of a stored value: the reply that last set it (NULL for rows
# loaded by other means).  It lets a reply that lands late lose to a reply
# fetched after it, whatever order they arrive in.
VERSION = ["source_fetched_at", "source_response_id"]


def high_water_marks(observations: DataFrame) -> DataFrame:
    """Latest stored date and number of distinct dates per region and series (NULL values count)."""
    return observations.groupBy(*PAIR).agg(
        F.max("obs_date").alias("last_date"), F.count_distinct("obs_date").alias("n_keys")
    )


def plan_fetch(
    observations: DataFrame,
    responses: DataFrame,
    series: DataFrame,
    lookback_months: int = 0,
    start_of_history: str = START_OF_HISTORY,
) -> DataFrame:
    """Start date of the next request per region and series.

    Pairs come from the store and from the landed replies, restricted to
    catalogued series.  The start is the day after the stored last date moved
    back ``lookback_months`` calendar months, never before the start of
    history, which is also the start for a pair with nothing stored.
    """
    pairs = (
        observations.select(*PAIR)
        .unionByName(responses.select(*PAIR))
        .distinct()
        .join(series.select("series_id").distinct(), "series_id", "left_semi")
    )
    marks = observations.groupBy(*PAIR).agg(F.max("obs_date").alias("last_date"))
    floor = F.lit(dt.date.fromisoformat(start_of_history))
    resumed = F.add_months(F.date_add(F.col("last_date"), 1), -lookback_months)
    start = F.when(F.col("last_date").isNull(), floor).otherwise(F.greatest(resumed, floor))
    return pairs.join(marks, PAIR, "left").select(
        *PAIR, "last_date", start.alias("start_date"), iso_text(start).alias("start_text")
    )


def collapse_stored(observations: DataFrame) -> DataFrame:
    """One row per key: exact replays count once, and of two copies of a key the later
    ``updated_at`` (then the larger ``observation_id``) wins.  Columns are unchanged."""
    order = ["updated_at", "observation_id"]
    others = [c for c in observations.columns if c not in (*KEY, *order)]
    winner = F.max(F.struct(*order, *others))  # one struct a row keeps what is shuffled small
    return observations.groupBy(*KEY).agg(winner.alias("w")).select(*KEY, "w.*").select(*observations.columns)


def batch_decisions(replies: DataFrame, series: DataFrame, repeated_dates: str = "reject") -> DataFrame:
    """One status row per reply: ``loaded``, ``empty``, ``unusable`` or ``rejected``, with a reason.

    Unusable: the reply failed, is not a JSON object with observations, or has
    a malformed date.  Rejected: it repeats a date, names a series that is not
    in the dimension, or holds a value that does not fit the stored decimal.
    With ``repeated_dates="keep_last"`` a repeated date is repaired instead:
    the last element per date in reply order is kept and the reply is judged
    on the rest.  The result keeps the reply's clean elements in ``clean``.
    """
    if repeated_dates not in ("reject", "keep_last"):
        raise ValueError("repeated_dates must be 'reject' or 'keep_last'")
    known = series.select("series_id").distinct().withColumn("_known", F.lit(True))
    r = with_clean(replies)
    if repeated_dates == "keep_last":
        r = keep_last_per_date(r.withColumn("clean", F.coalesce(F.col("clean"), F.array())), "clean")
    r = r.join(known, "series_id", "left")
    clean = F.coalesce(F.col("clean"), F.array())
    n_rows = F.size(clean)
    dup = n_rows != F.size(F.array_distinct(F.transform(clean, lambda e: e["obs_date"])))
    overflow = F.exists(clean, lambda e: e["value"].isNotNull() & to_storage_decimal(e["value"]).isNull())
    unusable = ~F.col("status").isin(BATCH_STATUSES) | F.col("has_malformed")
    reason = (
        F.when(F.col("has_malformed") & (F.col("status") == "ok"), F.lit("malformed_date"))
        .when(unusable, F.col("status"))
        .when(F.col("status") == "empty", F.lit("empty"))
        .when(dup, F.lit("duplicate_date"))
        .when(F.col("_known").isNull(), F.lit("orphan_series"))
        .when(overflow, F.lit("overflow"))
    )
    decision = (
        F.when(unusable, F.lit("unusable"))
        .when(F.col("status") == "empty", F.lit("empty"))
        .when(dup | F.col("_known").isNull() | overflow, F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return r.select(
        "response_id",
        "region_id",
        "series_id",
        "requested_start",
        "fetched_at",
        "landed_at",
        decision.alias("decision"),
        reason.alias("reason"),
        n_rows.cast("bigint").alias("n_rows"),
        clean.alias("clean"),
    )


def applied_rows(decisions: DataFrame) -> DataFrame:
    """Clean rows of the applied (``loaded``) replies, with their reply's order columns."""
    return decisions.where(F.col("decision") == "loaded").select(
        "response_id", "region_id", "series_id", "fetched_at", F.inline("clean")
    ).select("response_id", "pos", *PAIR, "obs_date", "value", "fetched_at")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """For each key, the value of the last applied reply holding it, in stored decimal form.

    Returns the key, ``value`` and the version columns of that reply.
    """
    order = F.struct("fetched_at", "response_id")
    last = rows.groupBy(*KEY).agg(
        F.max_by(F.struct("value", "fetched_at", "response_id"), order).alias("w")
    )
    return last.select(
        *KEY,
        to_storage_decimal(F.col("w.value")).alias("value"),
        F.col("w.fetched_at").alias("source_fetched_at"),
        F.col("w.response_id").alias("source_response_id"),
    )


def with_version(df: DataFrame) -> DataFrame:
    """Adds empty provenance columns to rows that were not set by a reply."""
    for c, t in zip(VERSION, ["timestamp_ntz", "bigint"]):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df


def next_observation_id(target: DataFrame) -> int:
    """First id above every id in ``target`` (1 for an empty table)."""
    top = target.agg(F.max("observation_id")).first()[0]
    return 1 if top is None else int(top) + 1


def by_year_and_pair(rows: DataFrame) -> DataFrame:
    """Rows dealt out by ranges of year, region and series, as the store writes them; adds ``year``."""
    return rows.withColumn("year", F.year("obs_date")).repartitionByRange("year", *PAIR)


def split_by_pair(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose region and series are surely not in ``batch``, and all others, without a shuffle.

    Pairs are told apart by one of ``PAIR_SLOTS`` hash slots, so that what is
    broadcast has a fixed size; a few other pairs share a slot with one of the batch.
    """
    slot = F.pmod(F.xxhash64(*PAIR), F.lit(PAIR_SLOTS)).cast("int").alias("_slot")
    taken = F.broadcast(batch.select(slot).distinct())
    stored = stored.select("*", slot)
    return stored.join(taken, "_slot", "left_anti").drop("_slot"), stored.join(taken, "_slot", "left_semi").drop("_slot")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    run_ts: dt.datetime,
    first_new_id: int | None = None,
    respect_versions: bool = True,
    collapse: bool = False,
    move_all: bool = False,
) -> DataFrame:
    """Merge ``batch`` (key, ``value`` and optional version columns) into ``target``.

    New keys are inserted, existing keys take the batch value (NULL included),
    nothing is deleted.  ``loaded_at`` stays for existing keys and is
    ``run_ts`` for new ones; ``updated_at`` is ``run_ts`` for every key the
    batch sets.  With ``respect_versions`` a batch row does not replace a
    stored value that came from a reply fetched later.  New keys get ids from
    ``first_new_id`` upward (unique, not dense).  ``batch`` holds a key once.

    With ``collapse`` a key that ``target`` holds more than once is reduced to one
    row, as by :func:`collapse_stored`, in the same pass.  ``move_all`` deals out
    all rows anew, also those that the batch does not touch, so that a store
    written from the result has few files.

    Returns the store columns plus the version columns.  Every part of the result
    is grouped by year, so it can be written by year without another shuffle.
    """
    target = with_version(target).select(*STORE_COLUMNS, *VERSION)
    batch = with_version(batch).select(*KEY, F.col("value").cast("decimal(12,4)").alias("value"), *VERSION)
    if first_new_id is None:
        first_new_id = next_observation_id(target)
    run = F.lit(run_ts).cast("timestamp_ntz")
    untouched = None
    if not (collapse or move_all):
        untouched, target = split_by_pair(target, batch)

    rows = target.withColumn("incoming", F.lit(False)).unionByName(batch.withColumn("incoming", F.lit(True)), allowMissingColumns=True)
    # The rows of a key: the batch's first, then the stored ones, the latest first.  A key with a NULL equals no other.
    no_match = F.when(F.greatest(*[F.col(k).isNull() for k in KEY]), F.col("incoming"))
    of_key = Window.partitionBy("year", *KEY, no_match).orderBy(F.desc("incoming"), F.desc("updated_at"), F.desc("observation_id"))
    everything = of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = by_year_and_pair(rows).select(
        "*",
        F.first(F.when(F.col("incoming"), F.struct("value", *VERSION))).over(everything).alias("b"),
        F.min("incoming").over(everything).alias("is_new"),
        F.lag("incoming", 1, True).over(of_key).alias("is_latest"),
    )
    rows = rows.where(F.col("is_new") | (~F.col("incoming") & (F.col("is_latest") if collapse else F.lit(True))))

    set_by_batch = F.col("b").isNotNull()
    take: Column = set_by_batch
    if respect_versions:
        newer = F.struct(*[F.col(f"b.{v}") for v in VERSION]) >= F.struct(*VERSION)
        take = take & (F.col(VERSION[0]).isNull() | F.col(f"b.{VERSION[0]}").isNull() | newer)
    merged = rows.select(
        "observation_id",
        *KEY,
        F.when(take, F.col("b.value")).otherwise(F.col("value")).alias("value"),
        F.when(set_by_batch, F.coalesce("loaded_at", run)).otherwise(F.col("loaded_at")).alias("loaded_at"),
        F.when(take, run).otherwise(F.col("updated_at")).alias("updated_at"),
        *[F.when(take, F.col(f"b.{v}")).otherwise(F.col(v)).alias(v) for v in VERSION],
        (set_by_batch & F.col("observation_id").isNull()).alias("needs_id"),
    )
    # New ids follow from the keys alone: their rank within a hash bucket, buckets interleaved.
    # However the rows are partitioned, a key gets the same id, and ids stay near the row count.
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(ID_BUCKETS))
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(*KEY)) - 1
    new_id = F.lit(first_new_id).cast("bigint") + rank.cast("bigint") * ID_BUCKETS + bucket
    added = by_year_and_pair(merged.where("needs_id").withColumn("observation_id", new_id)).drop("year", "needs_id")
    merged = merged.where("not needs_id").drop("needs_id").unionByName(added)
    return merged if untouched is None else untouched.unionByName(merged)


def late_rows_report(clean_rows: DataFrame, observations: DataFrame) -> DataFrame:
    """Incoming rows dated at or before their pair's stored last date: revisions and filled holes."""
    marks = observations.groupBy(*PAIR).agg(F.max("obs_date").alias("last_date"))
    late = clean_rows.join(marks, PAIR, "inner").where(F.col("obs_date") <= F.col("last_date"))
    stored = collapse_stored(observations.join(late.select(*KEY).distinct(), KEY, "left_semi")).select(
        *KEY, F.col("value").cast("double").alias("stored_value"), F.lit(True).alias("_stored")
    )
    j = late.join(stored, KEY, "left")
    is_new = F.col("_stored").isNull()
    rounded = to_storage_decimal(F.col("value")).cast("double")
    changed = (
        is_new
        | (F.col("value").isNull() != F.col("stored_value").isNull())
        | (F.col("value").isNotNull() & F.col("stored_value").isNotNull() & (rounded != F.col("stored_value")))
    )
    return j.select(
        "response_id", "pos", *KEY, "value", "stored_value", is_new.alias("is_new_key"), F.coalesce(changed, F.lit(True)).alias("changed")
    )


def revision_diff(start: DataFrame, batch_values: DataFrame) -> DataFrame:
    """Stored keys whose value the batch changes (NULL differs from any number, two NULLs are equal).

    Only keys in the batch can change, so the store is reduced to them first.
    """
    old = start.join(batch_values.select(*KEY), KEY, "left_semi").select(*KEY, F.col("value").alias("old_value"))
    new = batch_values.select(*KEY, F.col("value").cast("decimal(12,4)").alias("new_value"))
    return old.join(new, KEY, "inner").where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def load_summary(decisions: DataFrame) -> DataFrame:
    """Rows and batches submitted per region and series for applied replies, plus a total row."""
    applied = decisions.where(F.col("decision") == "loaded")
    per_pair = applied.groupBy(*PAIR).agg(
        F.sum("n_rows").cast("bigint").alias("rows_submitted"), F.count("*").cast("bigint").alias("batches_applied")
    )
    total = per_pair.agg(
        F.lit(None).cast("string").alias("region_id"),
        F.lit(None).cast("string").alias("series_id"),
        F.coalesce(F.sum("rows_submitted"), F.lit(0)).cast("bigint").alias("rows_submitted"),
        F.coalesce(F.sum("batches_applied"), F.lit(0)).cast("bigint").alias("batches_applied"),
    )
    return per_pair.unionByName(total)
