"""The scheduled incremental loader and the full historical load.

Both are one Spark job chain for all replies at once, with no loop over
series or batches:

1. create the dimension and fact tables if missing, insert new series;
2. parse every landed reply once and write the compact result (lineage cut);
3. decide per reply: loaded, empty, unusable or rejected, and write those
   status rows;
4. check quality per batch (the scheduled loader only warns; the initial load
   skips batches failing the basic profile);
5. merge the applied batches into the store and publish the new version only
   after its write has committed;
6. record the applied replies so a restarted run skips them.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.catalog import API_RESPONSES, START_OF_HISTORY, STORE_COLUMNS, default_rules, default_series
from monthline.functions.values import to_flag
from monthline.operators.incremental import (
    applied_rows,
    batch_decisions,
    latest_per_key,
    load_summary,
    plan_fetch,
    upsert,
)
from monthline.operators.payloads import parse_replies
from monthline.operators.quality import BASIC_PROFILE, batch_measures, failed_checks, quality_report
from monthline.operators.wide import analytics_snapshot, dashboard_view, inflation, pivot_fixed
from monthline.sources.landing import fetch_payloads, with_response_ids
from monthline.sources.snapshot_csv import log_preview, write_snapshot_csv
from monthline.sources.store import DIMENSION, FACTS, Store

log = logging.getLogger(__name__)

PROGRESS = "load_progress"
LANDED = "landed_replies"
FILES_A_YEAR = 50  # a merge into years of more files deals all their rows out anew
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)
DIMENSION_COLUMNS = ["series_id", "series_name", "description", "units", "frequency", "created_at"]


DASHBOARD_TABLE = "dashboard"
DASHBOARD_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("fed_funds_rate", T.DecimalType(12, 4)),
        T.StructField("cpi_yoy", T.DecimalType(20, 2)),
        T.StructField("unemployment", T.DecimalType(12, 4)),
        T.StructField("is_recession", T.ShortType()),
    ]
)
WIDE_SCHEMA = T.StructType([*DASHBOARD_SCHEMA.fields, T.StructField("cpi_index", T.DecimalType(12, 4))])


def publish_dashboard_table(store: Store, observations: DataFrame) -> None:
    """Write the dashboard table of some observations partitioned by year.

    Year-over-year values are computed over full history before the write, so
    a reader may prune to the years it shows: a year filter on this table
    skips whole partitions, which a filter over the raw facts cannot (it would
    have to pass below the YoY window).
    """
    wide = pivot_fixed(observations).withColumn("cpi_yoy", inflation()).withColumn("is_recession", to_flag(F.col("is_recession")))
    store.publish_by_year(DASHBOARD_TABLE, wide, WIDE_SCHEMA, ["region_id"])


def read_dashboard_table(store: Store, year_lo: int | None = None, year_hi: int | None = None) -> DataFrame:
    """The stored dashboard table for a range of years."""
    return store.by_year(DASHBOARD_TABLE, year_lo, year_hi).select(DASHBOARD_SCHEMA.names)


def refresh_dashboard_table(store: Store) -> list[int]:
    """Bring the stored dashboard table up to date with the facts; returns the years rewritten.

    The table notes which version of each fact year it was made from.  Only fact
    years with another version are read and pivoted again; other rows come from the
    table itself, which keeps the price index for this.  A changed row can alter
    inflation in the 12 rows after it, also in the next year.  Years without such a
    row keep their files, the others are written and published together: a refresh
    that stops changes nothing and can simply be run again.  A removed row counts as
    a change of its own year and of the row after it.
    """
    facts, made_from = store.folders_by_year(FACTS), store.sources_by_year(DASHBOARD_TABLE)
    changed = [y for y in sorted({*facts, *made_from}) if facts.get(y) != made_from.get(y)]
    if not changed:
        return []
    store.create_by_year(DASHBOARD_TABLE, WIDE_SCHEMA)
    key, values = ["region_id", "obs_date"], ["fed_funds_rate", "cpi_index", "unemployment", "is_recession"]
    stored = store.by_year(DASHBOARD_TABLE).select(*key, *values)
    again = F.year("obs_date").isin(changed)
    fresh = pivot_fixed(store.facts(changed)).withColumn("is_recession", to_flag(F.col("is_recession")))
    known = stored.where(again).select(*key, F.struct(*values).alias("known"))
    fresh = fresh.withColumn("fresh", F.struct(*values)).select(*key, "fresh").join(known, key, "full")
    fresh = fresh.select(*key, "fresh.*", (~F.col("fresh").eqNullSafe(F.col("known"))).alias("differs"), F.isnull("fresh").alias("gone"))
    rows = stored.where(~again).withColumns({"differs": F.lit(False), "gone": F.lit(False)}).unionByName(fresh)
    by_date = Window.partitionBy("region_id").orderBy("obs_date")
    rows = rows.withColumn("n_gone", F.count(F.when(F.col("gone"), 1)).over(by_date)).withColumn("year", F.year("obs_date"))
    lost = rows.where("gone").select("year")
    rows = rows.where("not gone").withColumn("differs", F.col("differs") | (F.col("n_gone") != F.lag("n_gone", 1, 0).over(by_date)))
    rows = rows.withColumn("cpi_yoy", inflation()).withColumn("touched", F.max("differs").over(by_date.rowsBetween(-12, 0)))
    years = sorted(r[0] for r in rows.where("touched").select("year").union(lost).distinct().collect())  # the calendar bounds them
    folders = store.write_years(DASHBOARD_TABLE, rows.where(F.col("year").isin(years)), WIDE_SCHEMA, ["region_id"]) if years else {}
    store.publish_years(DASHBOARD_TABLE, WIDE_SCHEMA, folders, emptied=set(years) - set(folders), sources=facts)
    return years


@dataclass
class LoadResult:
    observations: DataFrame
    statuses: DataFrame
    quality: DataFrame
    summary: DataFrame
    batch: DataFrame
    snapshot_path: str | None = None


def now() -> dt.datetime:
    """Run time, fixed once per run and passed down as a literal."""
    return dt.datetime.now().replace(microsecond=0)


def seed_series_dimension(store: Store, incoming: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Insert series not yet in the dimension; existing rows are never updated.

    The dimension is small (one row per series), so the new version is the old
    rows plus the new ones, published as a whole.
    """
    store.create_tables()
    current = store.table(DIMENSION)
    new = (
        incoming.dropDuplicates(["series_id"])
        .join(current.select("series_id"), "series_id", "left_anti")
        .select(*DIMENSION_COLUMNS[:-1], F.lit(run_ts).cast("timestamp_ntz").alias("created_at"))
    )
    return store.publish(DIMENSION, current.select(*DIMENSION_COLUMNS).unionByName(new))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back, cutting lineage at a durable table.

    The folder must not exist yet; nothing is ever overwritten.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _applied_ids(store: Store, source: str) -> DataFrame:
    """Ids of the replies of one source that are in the store; sources number their replies on their own."""
    log = store.read_log(PROGRESS, PROGRESS_SCHEMA)
    return log.where(F.coalesce("source", F.lit("landed")) == source).select("response_id").distinct()


def _record_applied(store: Store, decisions: DataFrame, run_ts: dt.datetime, source: str) -> None:
    applied = decisions.where(F.col("decision") == "loaded")
    stamps = [F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"), F.lit(source).alias("source")]
    store.append(PROGRESS, applied.select("response_id", "fetched_at", *stamps))


def _touched_facts(store: Store, batch: DataFrame) -> DataFrame:
    """The stored facts of the years a batch touches: few, as the calendar bounds them."""
    return store.facts([int(r[0]) for r in batch.select(F.year("obs_date")).distinct().collect()])


def _crowded(facts: DataFrame) -> bool:
    """Whether stored years have come to consist of many files, as every merge adds some."""
    files = facts.inputFiles()
    return len(files) > FILES_A_YEAR * len({x.rpartition("/")[0] for x in files})


def incremental_load(
    spark: SparkSession,
    responses: DataFrame,
    start: DataFrame | None,
    incoming_series: DataFrame,
    rules: DataFrame,
    store: Store,
    run_dir: str,
    run_ts: dt.datetime | None = None,
    snapshot_path: str | None = None,
    skip_recorded: bool = True,
    refresh_dashboard: bool = False,
    repeated_dates: str = "reject",
    source: str = "landed",
) -> LoadResult:
    """Check, clean and upsert every landed reply, then export the wide snapshot.

    With ``start`` (an existing fact table, as stored: exact replays and keys
    stored twice are collapsed here, the later ``updated_at`` winning) the
    store is built from it and the batches; this is how an existing table is
    first brought under the store.  Once the store holds facts, whoever loaded
    them, ``start`` is ignored, so the same call may be made again after any stop.
    With ``start=None`` the run merges into the published store and reads and
    rewrites only the observation years its batches touch.

    Quality failures are reported and only warn.  Replies already recorded as
    applied by an earlier run are skipped when ``skip_recorded`` is set; a
    reply landing late never overrides a value set by a reply fetched after it.
    ``source`` names where the replies were numbered: equal ids of two sources are
    different replies.
    With ``refresh_dashboard`` the year-partitioned dashboard table is
    brought up to date with the new facts.  ``repeated_dates="keep_last"`` repairs a
    reply that repeats a date (last element per date wins) instead of
    rejecting it.
    """
    run_ts = run_ts or now()
    dim = seed_series_dimension(store, incoming_series, run_ts)

    if store.has_facts():
        start = None
    if skip_recorded:  # before parsing, so that history is not parsed again
        responses = responses.join(_applied_ids(store, source), "response_id", "left_anti")
    replies = materialize(parse_replies(responses), f"{run_dir}/replies")

    decisions = materialize(batch_decisions(replies, dim, repeated_dates), f"{run_dir}/decisions")
    statuses = decisions.drop("clean")
    quality = materialize(quality_report(batch_measures(replies, rules)), f"{run_dir}/quality")
    failing = quality.where(~F.col("passed") & (F.col("severity") == "error")).select("response_id").distinct().count()
    if failing:
        log.warning("%d batches fail a quality check; loading them anyway", failing)

    batch = materialize(latest_per_key(applied_rows(decisions)), f"{run_dir}/batch")
    if start is None:
        target = _touched_facts(store, batch)
        first_id = store.next_observation_id()
    else:
        # Collapsing creates no ids, so the id high-water mark is read from the
        # raw table's id column rather than from the collapsed result.
        target = start
        first_id = store.next_observation_id(bootstrap=start.select("observation_id"))
    merged = upsert(target, batch, run_ts, first_new_id=first_id, collapse=start is not None, move_all=_crowded(target))
    store.publish_facts(merged, grouped=True)
    _record_applied(store, decisions, run_ts, source)

    summary = materialize(load_summary(decisions), f"{run_dir}/summary")
    total = summary.where(F.col("series_id").isNull() & F.col("region_id").isNull()).first()
    if total is not None:
        log.info("run summary: %d rows in %d applied batches", total.rows_submitted, total.batches_applied)
    observations = store.facts().select(*STORE_COLUMNS)
    if refresh_dashboard:
        refresh_dashboard_table(store)
    if snapshot_path:
        snapshot = analytics_snapshot(observations)
        write_snapshot_csv(snapshot, snapshot_path)
        log_preview(snapshot)
    return LoadResult(observations, statuses, quality, summary, batch, snapshot_path)


def fetch_and_load(
    spark: SparkSession,
    transport,
    pairs: DataFrame,
    start: DataFrame | None,
    store: Store,
    run_dir: str,
    incoming_series: DataFrame | None = None,
    rules: DataFrame | None = None,
    run_ts: dt.datetime | None = None,
    snapshot_path: str | None = None,
    view_name: str = "macro_dashboard",
    lookback_months: int = 0,
    partitions: int | None = None,
) -> LoadResult:
    """The whole scheduled run: resume from the store, fetch, land, load and publish the dashboard view.

    Every catalogued pair of region and series in ``pairs`` or the store is
    requested once, from the day after its last stored date.  Replies are
    landed in the store's log with their errors before anything is loaded; a
    failed request has the status ``failed`` and stops no other.  Without a
    catalog or rules, those of the four dashboard series are used.  ``start``
    is an existing fact table, as for :func:`incremental_load`.
    """
    series = default_series(spark) if incoming_series is None else incoming_series
    rules = default_rules(spark) if rules is None else rules
    store.create_tables()
    stored = start if start is not None and not store.has_facts() else store.facts()
    plan = plan_fetch(stored, pairs, series, lookback_months)
    fetched = materialize(fetch_payloads(plan, transport, partitions), f"{run_dir}/fetched")
    last = store.read_log(LANDED, API_RESPONSES).agg(F.max("response_id")).first()[0]
    landed = materialize(with_response_ids(fetched, (last or 0) + 1), f"{run_dir}/landed")
    store.append(LANDED, landed)

    result = incremental_load(spark, landed, start, series, rules, store, run_dir, run_ts, snapshot_path, source="fetched")
    dashboard_view(result.observations).createOrReplaceTempView(view_name)
    decision = F.when(F.col("reason") == "no_body", F.lit("failed")).otherwise(F.col("decision"))
    result.statuses = result.statuses.withColumn("decision", decision)
    return result


def initial_load(
    spark: SparkSession,
    responses: DataFrame,
    incoming_series: DataFrame,
    rules: DataFrame,
    store: Store,
    run_dir: str,
    run_ts: dt.datetime | None = None,
    start_of_history: str = START_OF_HISTORY,
) -> LoadResult:
    """Full load from full-history replies, into an empty store or beside the rows it has.

    A batch is applied only when the scheduled loader would apply it and it
    also passes the basic profile (not empty, at most 5% NULL values, no date
    twice).  Skipped batches are reported with their reasons.
    """
    run_ts = run_ts or now()
    dim = seed_series_dimension(store, incoming_series, run_ts)
    full = responses.where(F.col("requested_start") == F.lit(dt.date.fromisoformat(start_of_history)))
    replies = materialize(parse_replies(full), f"{run_dir}/replies")

    measures = batch_measures(replies, rules).withColumn("failed_checks", failed_checks(BASIC_PROFILE))
    basic = measures.select("response_id", "failed_checks")
    decisions = batch_decisions(replies, dim).join(basic, "response_id", "left")
    gate = F.col("failed_checks").isNotNull() & (F.size("failed_checks") == 0)
    decisions = decisions.withColumn(
        "decision",
        F.when((F.col("decision") == "loaded") & ~F.coalesce(gate, F.lit(False)), F.lit("skipped")).otherwise(
            F.col("decision")
        ),
    )
    decisions = materialize(decisions, f"{run_dir}/decisions")
    skipped = decisions.where(F.col("decision") == "skipped").count()
    if skipped:
        log.warning("%d batches skipped by the basic profile (see failed_checks in %s)", skipped, run_dir)

    batch = materialize(latest_per_key(applied_rows(decisions)), f"{run_dir}/batch")
    target = _touched_facts(store, batch)
    merged = upsert(target, batch, run_ts, first_new_id=store.next_observation_id(), move_all=_crowded(target))
    store.publish_facts(merged, grouped=True)
    _record_applied(store, decisions, run_ts, "landed")
    statuses = decisions.drop("clean")
    return LoadResult(
        store.facts().select(*STORE_COLUMNS),
        statuses,
        quality_report(batch_measures(replies, rules)),
        load_summary(decisions),
        batch,
    )
