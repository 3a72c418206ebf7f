"""Loaders in any order on one store, and a publication that stops; all rows are made up."""

import datetime as dt
import json

import pytest

from monthline.catalog import SCHEMAS
from monthline.plans import loaders
from monthline.session import run_dir
from monthline.sources.store import FACTS, VERSIONED_FACTS, Store

RULES = "series_id string, min_rows int, lo double, hi double"
SERIES = "series_id string, series_name string, description string, units string, frequency string, created_at timestamp_ntz"


def replies(spark, region, first_id, day, n=24, months=12, value=1):
    """Full histories of n made-up series regions, fetched on one day."""
    rows = []
    for i in range(n):
        items = [{"date": f"2020-{m + 1:02}-01", "value": str(value + i)} for m in range(months)]
        at = dt.datetime(2026, 7, day)
        rows.append((first_id + i, f"{region}{i}", "CPIX", dt.date(1950, 1, 1), at, at, 200, json.dumps({"observations": items}), None))
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


@pytest.fixture(scope="module")
def catalog(spark):
    series = spark.createDataFrame([("CPIX", "Prices", None, None, "Monthly", None)], SERIES)
    return series, spark.createDataFrame([("CPIX", 1, None, None)], RULES)


def transport(region_id, series_id, start):
    return 200, json.dumps({"observations": [{"date": "2021-01-01", "value": "5"}, {"date": "2021-02-01", "value": "6"}]}), None


@pytest.mark.parametrize("order", [("initial", "incremental", "fetch"), ("fetch", "incremental", "initial")], ids="-".join)
def test_no_order_loses_rows(spark, catalog, order):
    store = Store(spark, run_dir(spark, "orders"))
    series, rules = catalog
    start = spark.createDataFrame([(1, "OLD", "CPIX", dt.date(1999, 1, 1), None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))], SCHEMAS["observations"])
    pairs = spark.createDataFrame([(f"F{i}", "CPIX") for i in range(24)], "region_id string, series_id string")
    for step in order:
        work = run_dir(spark, f"orders-{step}")
        if step == "initial":
            loaders.initial_load(spark, replies(spark, "A", 1, 8), series, rules, store, work)
        elif step == "incremental":
            loaders.incremental_load(spark, replies(spark, "B", 30, 9), start, series, rules, store, work)
        else:
            loaders.fetch_and_load(spark, transport, pairs, None, store, work, series, rules)
    held = [(r.region_id, r.obs_date.year) for r in store.facts().collect()]  # fetching also asks for what is new on regions stored before
    assert all(held.count((f"{x}{i}", 2020)) == 12 for x in "AB" for i in range(24))
    assert all(held.count((f"F{i}", 2021)) == 2 for i in range(24))


def test_stopped_publication_shows_the_old_years(spark, monkeypatch):
    store = Store(spark, run_dir(spark, "stopped"))
    at = dt.datetime(2026, 1, 1)
    facts = lambda value: spark.createDataFrame([(y, "R", "CPIX", dt.date(y, 1, 1), None, at, at, None, value) for y in (2019, 2020, 2021)], VERSIONED_FACTS)
    store.publish_facts(facts(1))
    before = store.facts()
    with monkeypatch.context() as m:
        m.setattr(Store, "_show_years", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.publish_facts(facts(2))
    assert {r.source_response_id for r in store.facts().collect()} == {1}
    store.publish_facts(facts(3).where("observation_id > 2019"))
    assert sorted(r.source_response_id for r in store.facts().collect()) == [1, 3, 3]
    assert {r.source_response_id for r in before.collect()} == {1}  # a reader keeps what it began to read
    store.publish_years(FACTS, VERSIONED_FACTS, {}, emptied=[2019])
    assert store.facts().count() == 2


def test_stored_facts_are_packed_tightly(spark):
    store, at = Store(spark, run_dir(spark, "packed")), dt.datetime(2026, 1, 1)
    rows = [(y, "R", "CPIX", dt.date(y, 1, 1), None, at, at, None, 1) for y in (2020, 2021)]
    store.publish_facts(spark.createDataFrame(rows, VERSIONED_FACTS))
    assert all(x.endswith(".zstd.parquet") for x in store.facts().inputFiles())
    assert store.facts().count() == 2
