"""Refreshing the stored dashboard table in part, on facts made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from monthline.catalog import STORE_COLUMNS
from monthline.operators.wide import dashboard_view
from monthline.plans import loaders
from monthline.session import run_dir
from monthline.sources.store import VERSIONED_FACTS, Store


def facts(spark, values):
    at = dt.datetime(2026, 1, 1)
    rows = [(i + 1, region, series, day, Decimal(value), at, at, None, None) for i, ((region, series, day), value) in enumerate(values.items())]
    return spark.createDataFrame(rows, VERSIONED_FACTS)


def month(i):
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def test_refresh_equals_a_new_build(spark, monkeypatch):
    store = Store(spark, run_dir(spark, "refresh-test"))
    values = {(r, "CPIX", month(i)): 100 + i for r in ("A", "B") for i in range(60) if i != 30}
    values |= {("A", "CONSENT", month(i)): 5 for i in range(60)}

    def same_as_new():
        table, new = loaders.read_dashboard_table(store), dashboard_view(store.facts().select(STORE_COLUMNS))
        return table.exceptAll(new).count() == 0 and new.exceptAll(table).count() == 0

    store.publish_facts(facts(spark, values))
    assert loaders.refresh_dashboard_table(store) == [2000, 2001, 2002, 2003, 2004] and same_as_new()
    assert loaders.refresh_dashboard_table(store) == []

    before = store.folders_by_year(loaders.DASHBOARD_TABLE)
    old = loaders.read_dashboard_table(store).collect()
    values[("A", "CPIX", month(20))] = 500  # September 2001 is the base of September 2002
    values[("B", "CPIX", month(30))] = 130  # an absent month of 2002 that moves the bases of the twelve rows after it
    values[("A", "CONSENT", month(50))] = 6  # a series that the dashboard does not show
    store.publish_facts(facts(spark, {k: v for k, v in values.items() if k[2].year in (2001, 2002, 2004)}))
    with monkeypatch.context() as m:
        m.setattr(Store, "publish_years", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            loaders.refresh_dashboard_table(store)
    assert sorted(loaders.read_dashboard_table(store).collect()) == sorted(old)
    assert loaders.refresh_dashboard_table(store) == [2001, 2002, 2003] and same_as_new()
    after = store.folders_by_year(loaders.DASHBOARD_TABLE)
    assert {y for y in before if before[y] == after[y]} == {2000, 2004}

    gone = [("A", "CPIX", month(i)) for i in (21, 22)] + [("B", "CPIX", month(i)) for i in range(48, 60)]  # B ends a year earlier
    values = {k: v for k, v in values.items() if k not in gone and k[2].year < 2004}
    store.publish_facts(facts(spark, {k: v for k, v in values.items() if k[2].year == 2001}))
    store.publish_years("observations", VERSIONED_FACTS, {}, emptied=[2004])
    assert loaders.refresh_dashboard_table(store) == [2001, 2002, 2003, 2004] and same_as_new()  # the row after a removed one counts as changed
