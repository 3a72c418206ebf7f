"""History, regions and recessions on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from monthline.operators import history, insight, regions
from monthline.operators.wide import dashboard_view
from monthline.session import run_dir

VIEW = "region_id string, obs_date date, fed_funds_rate decimal(12,4), cpi_yoy decimal(20,2), unemployment decimal(12,4), is_recession smallint"
STORED = "observation_id long, region_id string, series_id string, obs_date date, value decimal(12,4), loaded_at timestamp_ntz, updated_at timestamp_ntz"
REPLY = (
    "response_id long, region_id string, series_id string, requested_start date, fetched_at timestamp_ntz, decision string,"
    " clean array<struct<pos: int, date_text: string, value_text: string, date_status: string, obs_date: date, value: double>>"
)


def month(i, day=1):
    return dt.date(2000 + i // 12, i % 12 + 1, day)


def view(spark, rows, region="R"):
    number = lambda x: None if x is None else Decimal(str(x))
    return spark.createDataFrame([(region, d, number(r), number(i), number(u), f) for d, r, i, u, f in rows], VIEW)


def reply(number, day, values, series="CPIX", decision="loaded", start=dt.date(1950, 1, 1)):
    clean = [(i, None, None, "ok", month(m), v) for i, (m, v) in enumerate(values.items())]
    return (number, "R", series, start, dt.datetime(2026, 7, day), decision, clean)


def stored(spark, values, series="CPIX"):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i + 1, "R", series, month(m), None if v is None else Decimal(str(v)), at, at) for i, (m, v) in enumerate(values.items())], STORED)


def test_versions_start_only_with_another_value(spark):
    replies = [reply(3, 9, {0: 1.0, 1: None}), reply(1, 8, {0: 2.0, 1: None, 2: 5.0}), reply(2, 8, {0: 2.00004}), reply(4, 10, {0: 9.0}, decision="rejected")]
    got = history.revision_history(stored(spark, {0: 1, 1: None, 7: 4}), spark.createDataFrame(replies, REPLY)).collect()
    day = lambda d: dt.datetime(2026, 7, d)
    old = dt.datetime(2026, 1, 1)
    assert sorted((r.obs_date, r.version, r.value and float(r.value), r.valid_from, r.valid_to) for r in got) == [
        (month(0), 1, 1.0, old, day(8)),
        (month(0), 2, 2.0, day(8), day(9)),
        (month(0), 3, 1.0, day(9), None),
        (month(1), 1, None, old, None),
        (month(2), 1, 5.0, day(8), None),
        (month(7), 1, 4.0, old, None),
    ]


def test_store_against_its_newest_history(spark):
    newest = {0: 1.0, 1: 2.0, 2: None, 3: None, 5: None}
    replies = [reply(1, 8, {0: 7.0, 9: 7.0}), reply(2, 9, newest), reply(3, 10, {0: 8.0}, start=dt.date(2020, 1, 1)), reply(4, 11, {}), reply(5, 9, {0: 1.0}, series="NEW")]
    facts = stored(spark, {0: 1, 1: 3, 2: 4, 3: None, 4: None}).union(stored(spark, {0: 1}, series="UNASKED"))
    got = history.reconcile_store(facts, spark.createDataFrame(replies, REPLY)).collect()
    assert sorted((r.series_id, r.obs_date, r.difference) for r in got) == [
        ("CPIX", month(1), "changed"),
        ("CPIX", month(2), "changed"),
        ("CPIX", month(4), "withdrawn"),
        ("CPIX", month(5), "missing"),
        ("NEW", month(0), "missing"),
    ]


def test_dashboard_as_of(spark):
    facts = stored(spark, {i: 100 + i for i in range(14)})
    replies = [reply(1, 8, {0: 50.0, 14: 120.0})]
    versions = history.revision_history(facts, spark.createDataFrame(replies, REPLY))
    then = {r.obs_date: r for r in history.dashboard_as_of(versions, dt.datetime(2026, 7, 1)).collect()}
    assert len(then) == 14 and {d for d, r in then.items() if r.revised} == {month(12)}  # its base month was revised later
    assert then[month(12)].cpi_yoy == Decimal("12.00")
    now = history.dashboard_as_of(versions, dt.datetime(2026, 7, 8))
    assert now.where("revised").count() == 0
    today = dashboard_view(versions.where("valid_to is null"))
    assert now.drop("revised").exceptAll(today).count() == 0 and now.count() == 15


def test_members_over_trees_and_loops(spark):
    parents = {"world": None, "country": "world", "state": "country", "metro": "state", "alone": "unknown", "a": "b", "b": "c", "c": "a", "self": "self", "below a": "a"}
    parents |= {f"chain{i}": f"chain{i - 1}" if i else None for i in range(40)}
    frame = spark.createDataFrame(list(parents.items()), "region_id string, parent_id string")
    got = {}
    for r in regions.region_members(frame, run_dir(spark, "members-test")).collect():
        got.setdefault(r.region_id, []).append(r.member_id)
    assert sorted(got["world"]) == ["country", "metro", "state", "world"] and sorted(got["state"]) == ["metro", "state"]
    assert got["alone"] == ["alone"] and got["self"] == ["self"] and "unknown" not in got
    assert sorted(got["a"]) == sorted(got["b"]) == ["a", "b", "below a", "c"]
    assert len(got["chain0"]) == 40


def test_rollup_rounds_once(spark):
    rows = view(spark, [(month(0), 1, None, "0.0100", 1)], "a").union(view(spark, [(month(0), 2, None, "0.0000", 0)], "b"))
    members = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("empty", "empty")], "region_id string, member_id string")
    got = {r.region_id: r for r in regions.region_rollup(rows, members).collect()}
    assert tuple(got["a"]) == ("a", month(0), 2, 1, Decimal("1.50"), None, Decimal("0.01"))
    assert len(got) == 2 and got["b"].n_in_recession == 0


def test_lag_effects_with_absent_months_and_constants(spark):
    rate = [(i * 7) % 5 for i in range(60)]
    rows = [(month(i), rate[i], 3, rate[i - 2] if i > 1 else None, 0) for i in range(60) if i not in (20, 33)]
    got = {r.lag_months: r for r in insight.policy_lag_effects(view(spark, rows)).collect()}
    assert set(got) == set(range(1, 25))
    held = {i: r for i, r in enumerate(rate) if i not in (20, 33)}
    for lag in (1, 3, 24):
        known = [t for t in held if t - 12 in held and t + lag in held]
        x, y = [held[t] - held[t - 12] for t in known], [rate[t + lag - 2] - rate[t - 2] for t in known]
        mx, my = sum(x) / len(x), sum(y) / len(y)
        want = sum((a - mx) * (b - my) for a, b in zip(x, y)) / (sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y)) ** 0.5
        assert got[lag].n_unemployment == len(known) == got[lag].n_inflation
        assert got[lag].corr_unemployment == pytest.approx(want) and got[lag].corr_inflation is None


def test_recession_profile_with_ties_and_nulls(spark):
    flags = [1, 1, 0, 0, 1, None, 0, 1, 1]
    jobless = [5, 7, 7, 1, None, None, 2, 3, 4]
    rows = [(month(i), i, None if i == 2 else i, u, f) for i, (f, u) in enumerate(zip(flags, jobless))]
    first, second = sorted(insight.recession_profile(view(spark, rows)).collect(), key=lambda r: r.start_date)  # the last one is still running
    assert tuple(first) == ("R", month(0), month(2), 2, None, 2, 7, month(1))
    assert tuple(second) == ("R", month(4), month(5), 1, 1, None, None, None)


def test_suspect_values_and_scorecard(spark):
    values = {i: 10 + i % 2 for i in range(12)} | {5: 500, 9: -40}
    rules = spark.createDataFrame([("CPIX", 1, 0.0, 1000.0)], "series_id string, min_rows int, lo double, hi double")
    got = insight.suspect_values(stored(spark, values), rules).orderBy("obs_date").collect()
    assert [(r.obs_date, r.in_range, r.typical_change) for r in got] == [(month(5), True, 1.0), (month(9), False, 1.0)]
    assert insight.suspect_values(stored(spark, {i: 3 for i in range(5)}), rules).count() == 0
    rows = [(month(0), 1, "2.00", "4.0000", 0), (month(1), 1, "2.01", "4.0100", 0), (month(2), 1, None, "9", 0)]
    assert [tuple(r) for r in insight.mandate_scorecard(view(spark, rows)).collect()] == [("R", 2000, 2, Decimal("0.01"), Decimal("0.01"), 1, 1, 1)]
