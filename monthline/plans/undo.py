"""Take applied replies back out of the store, as though they had never been loaded."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.catalog import API_RESPONSES, STORE_COLUMNS
from monthline.operators.incremental import KEY, PAIR, VERSION, applied_rows, batch_decisions, by_year_and_pair, collapse_stored, latest_per_key, split_by_pair
from monthline.operators.payloads import parse_replies
from monthline.plans.loaders import LANDED, PROGRESS, PROGRESS_SCHEMA, materialize, now
from monthline.sources.store import DIMENSION, FACTS, VERSIONED_FACTS, Store

log = logging.getLogger(__name__)

UNDONE = "undone_replies"
REPLY = ["source", "response_id", "fetched_at"]


@dataclass
class UndoResult:
    observations: DataFrame
    changes: DataFrame
    batches: DataFrame


def undo_batches(
    store: Store,
    undone: DataFrame,
    landed: DataFrame,
    start: DataFrame | None,
    run_dir: str,
    run_ts: dt.datetime | None = None,
    source: str = "landed",
) -> UndoResult:
    """Undo the replies of ``source`` whose ``response_id`` is in ``undone``; ids never applied have no effect.

    A key whose current value came from an undone reply falls back to the latest
    other applied reply that holds it, else to ``start``, the table that the store
    was first built from.  If neither has the key, it is removed.  ``landed`` holds
    the landed replies; those that the store fetched itself are read from its own
    log.  ``observation_id`` and ``loaded_at`` stay, and ``updated_at`` moves only
    where the value changes.

    Undone replies stay recorded as applied, so no later load brings them back, and
    are noted before the facts change: a run that stops is completed by the next
    one, and no later undo falls back to them.  Only years with such keys are
    rewritten, and only replies of their regions and series are parsed.  Facts of
    other regions and series are copied into the new years without a shuffle.

    ``changes`` lists the keys that were ``restored`` or ``removed`` with both
    values, ``batches`` counts them for each undone reply.
    """
    run = F.lit(run_ts or now()).cast("timestamp_ntz")
    applied = store.read_log(PROGRESS, PROGRESS_SCHEMA).withColumn("source", F.coalesce("source", F.lit("landed"))).select(*REPLY).distinct()
    chosen = applied.where(F.col("source") == source).join(undone.select("response_id"), "response_id", "left_semi").select(*REPLY)
    chosen = materialize(chosen, f"{run_dir}/chosen")
    noted = store.read_log(UNDONE, chosen.schema)
    store.append(UNDONE, chosen.join(noted, REPLY, "left_anti"))
    noted = store.read_log(UNDONE, chosen.schema).distinct()

    version = F.struct(F.col("fetched_at").alias(VERSION[0]), F.col("response_id").alias(VERSION[1]))
    hit = store.facts().join(noted.select(version.alias("v")).select("v.*").distinct(), VERSION, "left_semi")
    hit = materialize(hit.select(*STORE_COLUMNS, *VERSION), f"{run_dir}/hit")

    remaining = applied.join(noted, REPLY, "left_anti")
    series = store.table(DIMENSION)

    def rows_of(replies: DataFrame, name: str) -> DataFrame:
        replies = replies.join(remaining.where(F.col("source") == name), ["response_id", "fetched_at"], "left_semi").join(hit, PAIR, "left_semi")
        parsed = materialize(parse_replies(replies), f"{run_dir}/{name}")
        return applied_rows(batch_decisions(parsed, series, "keep_last"))  # all were applied, repaired or as they were

    rows = rows_of(landed, "landed").unionByName(rows_of(store.read_log(LANDED, API_RESPONSES), "fetched"))
    latest = latest_per_key(rows.join(hit, KEY, "left_semi")).select(*KEY, F.struct("value", *VERSION).alias("other"))
    changes = hit.withColumnsRenamed({x: f"undone_{x}" for x in VERSION}).withColumnRenamed("value", "old_value").join(latest, KEY, "left")
    if start is None:
        changes = changes.withColumn("stored", F.lit(None).cast("struct<value: decimal(12,4)>"))
    else:
        stored = collapse_stored(start.join(hit, KEY, "left_semi")).select(*KEY, F.struct("value").alias("stored"))
        changes = changes.join(stored, KEY, "left")
    value = F.when(F.col("other").isNotNull(), F.col("other.value")).otherwise(F.col("stored.value"))
    changes = changes.select(
        "observation_id", *KEY, "old_value", value.alias("value"), "loaded_at",
        F.when(value.eqNullSafe(F.col("old_value")), F.col("updated_at")).otherwise(run).alias("updated_at"),
        *[F.col(f"other.{x}").alias(x) for x in VERSION], *[f"undone_{x}" for x in VERSION],
        F.when(F.col("other").isNull() & F.col("stored").isNull(), "removed").otherwise("restored").alias("change"),
    )
    changes = materialize(changes, f"{run_dir}/changes")

    years = [int(r[0]) for r in changes.select(F.year("obs_date")).distinct().collect()]  # the calendar bounds them
    if years:
        untouched, facts = split_by_pair(store.facts(years).select(*STORE_COLUMNS, *VERSION), changes)
        restored = changes.where("change = 'restored'").select(*STORE_COLUMNS, *VERSION)
        kept = by_year_and_pair(facts.join(changes, KEY, "left_anti").unionByName(restored)).drop("year")
        folders = store.write_years(FACTS, untouched.unionByName(kept), VERSIONED_FACTS, PAIR, grouped=True)
        store.publish_years(FACTS, VERSIONED_FACTS, folders, emptied=set(years) - set(folders))

    count = lambda kind: F.count(F.when(F.col("change") == kind, 1)).alias(f"n_{kind}")
    undone_by = [F.col(f"undone_{x}").alias(y) for x, y in zip(VERSION, ["fetched_at", "response_id"])]
    per_reply = changes.groupBy(*undone_by).agg(count("restored"), count("removed"))
    batches = chosen.join(per_reply, ["fetched_at", "response_id"], "left").fillna(0, ["n_restored", "n_removed"])
    batches = materialize(batches.select(*REPLY, "n_restored", "n_removed"), f"{run_dir}/batches")
    log.info("undid %d batches over %d years", batches.count(), len(years))
    return UndoResult(store.facts().select(*STORE_COLUMNS), changes.select(*KEY, "change", "old_value", F.col("value").alias("new_value")), batches)
