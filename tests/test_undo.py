"""Undoing applied batches; the small rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from monthline.catalog import SCHEMAS
from monthline.plans import loaders, loading
from monthline.plans.undo import undo_batches
from monthline.session import run_dir
from monthline.sources.store import Store
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.test_loader_orders import RULES, SERIES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bad_batches_leave_no_trace(spark, folder):
    base = os.path.join(data_root(), folder)
    out = loading.undo_bad_batches(spark, base)
    assert_same_rows(out, base, loading.UNDO_BAD_BATCHES_VALUES_SQL, places=3, columns=["region_id", "series_id", "obs_date", "value"])
    assert out.select("observation_id").distinct().count() == out.count()


def test_values_fall_back_one_batch_at_a_time(spark):
    day = lambda y: dt.date(y, 1, 1)
    old, loaded_at = dt.datetime(2026, 1, 1), dt.datetime(2026, 8, 1)

    def reply(number, fetched, values):
        at = dt.datetime(2026, 7, fetched)
        body = json.dumps({"observations": [{"date": f"{y}-01-01", "value": v} for y, v in values.items()]})
        return (number, "R", "CPIX", day(1950), at, at, 200, body, None)

    replies = [reply(1, 1, {2001: "1", 2002: "1", 2003: "."}), reply(2, 2, {2000: "7", 2001: "2", 2002: "1", 2003: "2", 2004: "2"}), reply(3, 3, {2001: "3", 2005: "3"})]
    responses = spark.createDataFrame(replies, SCHEMAS["api_responses"])
    start = spark.createDataFrame([(1, "R", "CPIX", day(2000), None, old, old), (2, "R", "CPIX", day(2006), None, old, old)], SCHEMAS["observations"])
    series = spark.createDataFrame([("CPIX", "Prices", None, None, "Monthly", None)], SERIES)
    rules = spark.createDataFrame([("CPIX", 1, None, None)], RULES)
    store = Store(spark, run_dir(spark, "undo"))
    load = lambda: loaders.incremental_load(spark, responses, start, series, rules, store, run_dir(spark, "undo-load"), loaded_at)
    load()
    ids = {r.obs_date: (r.observation_id, r.loaded_at) for r in store.facts().collect()}

    def undo(numbers, on):
        chosen = spark.createDataFrame([(x,) for x in numbers], "response_id long")
        result = undo_batches(store, chosen, responses, start, run_dir(spark, "undo-run"), dt.datetime(2026, 9, on))
        rows = result.observations.collect()
        assert all(ids[r.obs_date] == (r.observation_id, r.loaded_at) for r in rows)
        return result, {r.obs_date.year: (r.value and int(r.value), r.updated_at) for r in rows}

    september = lambda d: dt.datetime(2026, 9, d)
    result, values = undo([2, 77], 1)
    after = {2000: (None, september(1)), 2001: (3, loaded_at), 2002: (1, loaded_at), 2003: (None, september(1)), 2005: (3, loaded_at), 2006: (None, old)}
    assert values == after
    assert [(r.response_id, r.n_restored, r.n_removed) for r in result.batches.collect()] == [(2, 3, 1)]
    assert {r.obs_date.year: r.change for r in result.changes.collect()} == {2000: "restored", 2002: "restored", 2003: "restored", 2004: "removed"}
    assert undo([2], 2)[1] == after
    load()  # undone replies do not come back
    assert undo([3], 3)[1] == {**{y: x for y, x in after.items() if y != 2005}, 2001: (1, september(3))}
    assert 2005 not in store.folders_by_year("observations")


def test_facts_of_other_series_are_not_shuffled(spark):
    written = []

    class Watched(Store):
        def write_years(self, name, df, *args, **kwargs):
            written.append(df)
            return super().write_years(name, df, *args, **kwargs)

    at, day = dt.datetime(2026, 7, 1), dt.date(2001, 1, 1)
    body = json.dumps({"observations": [{"date": "2001-01-01", "value": "5"}]})
    responses = spark.createDataFrame([(1, "R", "CPIX", day, at, at, 200, body, None)], SCHEMAS["api_responses"])
    start = spark.createDataFrame([(i, f"R{i}", "CPIX", day, None, at, at) for i in range(1, 9)], SCHEMAS["observations"])
    series = spark.createDataFrame([("CPIX", "Prices", None, None, "Monthly", None)], SERIES)
    store = Watched(spark, run_dir(spark, "undo"))
    loaders.incremental_load(spark, responses, start, series, spark.createDataFrame([("CPIX", 1, None, None)], RULES), store, run_dir(spark, "undo-load"))
    left = undo_batches(store, responses.select("response_id"), responses, start, run_dir(spark, "undo-run")).observations
    assert sorted(r.observation_id for r in left.collect()) == [*range(1, 9)]
    others = written[-1]._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "LeftAnti" in others and "Repartition" not in others
