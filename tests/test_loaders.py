"""The loaders: final keys and values against expected-rows SQL, plus run-time properties."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from monthline.operators.incremental import collapse_stored
from monthline.plans import loaders, loading
from monthline.session import run_dir
from monthline.sources.store import Store
from monthline.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_root

KEY = ["region_id", "series_id", "obs_date"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_load_values(spark, folder):
    base = os.path.join(data_root(), folder)
    out = loading.incremental_load(spark, base)
    assert_same_rows(out, base, loading.INCREMENTAL_LOAD_VALUES_SQL, places=3, columns=[*KEY, "value"])
    assert out.select("observation_id").distinct().count() == out.count()
    assert out.select(*KEY).distinct().count() == out.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_initial_load_values(spark, folder):
    base = os.path.join(data_root(), folder)
    out = loading.initial_load(spark, base)
    assert_same_rows(out, base, loading.INITIAL_LOAD_VALUES_SQL, places=3, columns=[*KEY, "value"])
    assert out.select("observation_id").distinct().count() == out.count()
    assert out.where(F.col("loaded_at") != F.col("updated_at")).count() == 0


def _run(spark, base, store, start, run_ts, responses=None):
    return loaders.incremental_load(
        spark,
        responses if responses is not None else read_table(spark, base, "api_responses"),
        start,
        read_table(spark, base, "indicator_series"),
        read_table(spark, base, "series_rules"),
        store,
        run_dir(spark, "test-load"),
        run_ts=run_ts,
    )


def test_audit_times_and_rerun(spark, sf001):
    store = Store(spark, run_dir(spark, "test-store"))
    stored = collapse_stored(read_table(spark, sf001, "observations"))
    t1 = dt.datetime(2026, 9, 1, 0, 0, 0)
    first = _run(spark, sf001, store, stored, t1)
    out = first.observations.cache()
    before = stored.select(*KEY, F.col("loaded_at").alias("old_loaded"), F.col("updated_at").alias("old_updated"))
    j = out.join(before, KEY, "left")
    batch_keys = first.batch.select(*KEY).withColumn("in_batch", F.lit(True))
    j = j.join(batch_keys, KEY, "left")
    # keys stored before keep loaded_at; new keys get the run time
    assert j.where(F.col("old_loaded").isNotNull() & (F.col("loaded_at") != F.col("old_loaded"))).count() == 0
    assert j.where(F.col("old_loaded").isNull() & (F.col("loaded_at") != F.lit(t1))).count() == 0
    # updated_at moves exactly on batch keys
    assert j.where(F.col("in_batch").isNotNull() & (F.col("updated_at") != F.lit(t1))).count() == 0
    assert j.where(F.col("in_batch").isNull() & (F.col("updated_at") != F.col("old_updated"))).count() == 0

    # a second run over the same replies skips the recorded ones and changes nothing
    second = _run(spark, sf001, store, None, dt.datetime(2026, 9, 2))
    a = out.select(*KEY, "value", "loaded_at", "updated_at", "observation_id")
    b = second.observations.select(*KEY, "value", "loaded_at", "updated_at", "observation_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_reply_never_overrides_later_fetch(spark, sf001):
    """Loading replies in two runs, later-fetched first, ends as one run over all of them."""
    responses = read_table(spark, sf001, "api_responses")
    median = responses.select(F.percentile_approx(F.unix_timestamp("fetched_at"), 0.5)).first()[0]
    late = responses.where(F.unix_timestamp("fetched_at") > median)
    early = responses.where(F.unix_timestamp("fetched_at") <= median)
    stored = collapse_stored(read_table(spark, sf001, "observations"))

    store = Store(spark, run_dir(spark, "test-store"))
    _run(spark, sf001, store, stored, dt.datetime(2026, 9, 1), responses=late)
    two_runs = _run(spark, sf001, store, None, dt.datetime(2026, 9, 2), responses=early)

    one_store = Store(spark, run_dir(spark, "test-store"))
    one_run = _run(spark, sf001, one_store, stored, dt.datetime(2026, 9, 1))
    a = two_runs.observations.select(*KEY, "value")
    b = one_run.observations.select(*KEY, "value")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_rewrites_only_touched_years(spark, sf001):
    """After the store is built, a run whose replies touch a few years leaves all other years' files alone."""
    from monthline.sources.store import FACTS

    store = Store(spark, run_dir(spark, "test-store"))
    stored = collapse_stored(read_table(spark, sf001, "observations"))
    responses = read_table(spark, sf001, "api_responses")
    incremental_only = responses.where(F.col("requested_start") > F.lit(dt.date(2025, 1, 1)))
    _run(spark, sf001, store, stored, dt.datetime(2026, 9, 1), responses=incremental_only.where(F.lit(False)))

    def files_by_year():
        t = store.table(FACTS).select("obs_year", F.input_file_name().alias("f")).distinct()
        return {(r.obs_year, r.f) for r in t.collect()}

    before = files_by_year()
    result = _run(spark, sf001, store, None, dt.datetime(2026, 9, 2), responses=incremental_only)
    touched = {r[0] for r in result.batch.select(F.year("obs_date")).distinct().collect()}
    after = files_by_year()
    assert touched and len(touched) < len({y for y, _ in before})
    assert {x for x in before if x[0] not in touched} == {x for x in after if x[0] not in touched}
    assert {x for x in before if x[0] in touched}.isdisjoint({x for x in after if x[0] in touched})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_initial_load_skipped_complements_applied(spark, folder):
    """Skipped full-history replies are exactly those the initial load does not apply."""
    from tests.compare import duck

    base = os.path.join(data_root(), folder)
    skipped = {r.response_id for r in loading.initial_load_skipped(spark, base).select("response_id").collect()}
    ctes = loading._loader_ctes(
        "requested_start = DATE '1950-01-01' AND n_rows > 0 AND n_null <= 0.05 * n_rows",
        "SELECT * FROM observations WHERE false",
    )
    _, applied = duck(base, ctes + " SELECT response_id FROM applied_ids")
    _, full = duck(base, "SELECT DISTINCT response_id FROM api_responses WHERE requested_start = DATE '1950-01-01'")
    assert skipped == {r[0] for r in full} - {r[0] for r in applied}
    assert skipped


def test_dashboard_table_prunes_years(spark, sf001):
    """A year range read of the stored dashboard table scans only those year partitions."""
    from monthline.plans import dashboard

    df = dashboard.dashboard_table(spark, sf001, 2000, 2001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(obs_year" in plan and "obs_year#" in plan
    years = {r[0] for r in df.select(F.year("obs_date")).distinct().collect()}
    assert years == {2000, 2001}
    files = {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    assert all("obs_year=2000" in f or "obs_year=2001" in f for f in files)
