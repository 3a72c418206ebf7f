"""Loads that run again, replies that strain the JSON readers and snapshot files; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthline.catalog import SCHEMAS
from monthline.operators import incremental, payloads, yoy
from monthline.plans import loaders
from monthline.session import run_dir
from monthline.sources import snapshot_csv
from monthline.sources.store import VERSIONED_FACTS, Store
from monthline.sources.tables import read_table

KEY = ["region_id", "series_id", "obs_date"]


def replies(spark, bodies):
    rows = [(i, "R1", "CPIX", dt.date(1950, 1, 1), dt.datetime(2026, 7, 8), dt.datetime(2026, 7, 8), 200, x, None) for i, x in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


def test_unusual_replies_keep_their_rows(spark):
    item = '{"date":"2020-01-01","value":"1.5"}'
    bodies = [
        f'{{"observations":[{item},{{"date":"2020-02-01","value":"2","note":"{"x" * 21_000_000}"}}]}}',
        f'{{"a":1,"a":2,"observations":[{item}]}}',
        '{"a":1,"a":2}',
        '{"observations":[{"date":"2020',
        f'{{"observations":[{item}]}}',
    ]
    got = {r.response_id: r for r in payloads.parse_replies(replies(spark, bodies)).collect()}
    assert [got[i].status for i in range(5)] == ["ok", "ok", "no_observations", "not_json", "ok"]
    assert [e.value for e in got[0].elements] == [1.5, 2.0]
    assert got[1].elements[0].obs_date == dt.date(2020, 1, 1)


def test_replies_are_judged_exactly(spark):
    item = '{"date":"2020-01-01","value":%s}'
    body = lambda *values: '{"observations":[' + ",".join(item % x for x in values) + "]}"
    bodies = {
        '{"observations":[]} x': "not_json",
        '{"observations":[]}{}': "not_json",
        '{"observations":[]},"a":1': "not_json",
        '{"observations":[]}]': "not_json",
        ' {"observations":[]} \n': "empty",
        '{"a":1,"a":2,"observations":[]} x': "not_json",
        "": "not_json",
        "null": "not_object",
        '"ok"': "not_object",
        "[1]": "not_object",
        "{}": "no_observations",
        '{"value": 4, "observations": null}': "no_observations",
        body("4.50", "1e3", "-0.10 ", "1E-2", '"4.50"', "null", '"say \\"value\\":4.50}"', "12345678901234567890.10"): "ok",
        body("01"): "not_json",
        '{"a":1,"a":2,' + body("4.50")[1:]: "ok",
    }
    got = {r.response_id: r for r in payloads.parse_replies(replies(spark, bodies)).collect()}
    assert [got[i].status for i in range(len(bodies))] == list(bodies.values())
    assert [e.value_text for e in got[12].elements] == ["4.50", "1e3", "-0.10", "1E-2", "4.50", None, 'say "value":4.50}', "12345678901234567890.10"]
    assert [e.value_text for e in got[14].elements] == ["4.50"]
    assert [r.status for r in payloads.reply_status(replies(spark, bodies)).orderBy("response_id").collect()] == list(bodies.values())


def test_same_load_twice_changes_nothing(spark, sf0001):
    store = Store(spark, run_dir(spark, "twice"))
    tables = [read_table(spark, sf0001, x) for x in ("api_responses", "observations", "indicator_series", "series_rules")]
    seen = []
    for day in (1, 2):
        found = loaders.incremental_load(spark, *tables, store, run_dir(spark, "twice-work"), run_ts=dt.datetime(2026, 9, day))
        seen.append({tuple(r) for r in found.observations.select(*KEY, "value", "observation_id").collect()})
    assert seen[0] == seen[1]


def test_initial_load_keeps_other_rows(spark, sf0001):
    store = Store(spark, run_dir(spark, "beside"))
    row = (7, "ELSEWHERE", "CPIX", dt.date(2000, 1, 1), None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), None, None)
    store.publish_facts(spark.createDataFrame([row], VERSIONED_FACTS))
    tables = [read_table(spark, sf0001, x) for x in ("api_responses", "indicator_series", "series_rules")]
    loaded = loaders.initial_load(spark, *tables, store, run_dir(spark, "beside-work")).observations
    assert loaded.where("region_id = 'ELSEWHERE' and observation_id = 7").count() == 1
    assert loaded.count() == loaded.select("observation_id").distinct().count() > 1


def test_new_ids_do_not_depend_on_partitions(spark):
    rows = [(f"R{i % 7}", "CPIX", dt.date(2000 + i // 12 % 20, i % 12 + 1, 1), None, None, None) for i in range(0, 900)]
    batch = spark.createDataFrame(rows, "region_id string, series_id string, obs_date date, value decimal(12,4), source_fetched_at timestamp_ntz, source_response_id long").dropDuplicates(KEY)
    empty = spark.createDataFrame([], VERSIONED_FACTS)
    found = [{tuple(r) for r in incremental.upsert(empty, batch.repartition(n), dt.datetime(2026, 1, 1), first_new_id=50).select(*KEY, "observation_id").collect()} for n in (2, 7)]
    assert found[0] == found[1]
    ids = {x[-1] for x in found[0]}
    assert len(ids) == batch.count() and min(ids) >= 50


def test_merge_collapses_and_shuffles_once(spark):
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    day, later = dt.date(2000, 1, 1), dt.date(2001, 1, 1)
    rows = [(1, "A", "CPIX", day, 1, old), (2, "A", "CPIX", day, 2, new), (2, "A", "CPIX", day, 2, new), (3, "B", "CPIX", day, 3, old), (4, None, "CPIX", day, 4, old), (5, "A", "CPIX", later, 5, old)]
    schema = "observation_id long, region_id string, series_id string, obs_date date, value int, updated_at timestamp_ntz"
    stored = spark.createDataFrame(rows, schema).selectExpr("observation_id", *KEY, "cast(value as decimal(12,4)) value", "updated_at loaded_at", "updated_at")
    batch = spark.createDataFrame([("A", "CPIX", day, 9), (None, "CPIX", day, 8), ("C", "CPIX", day, 7)], "region_id string, series_id string, obs_date date, value int")
    run = dt.datetime(2026, 2, 1)
    merged = incremental.upsert(stored, batch, run, first_new_id=100, collapse=True)
    found = {(r.region_id, r.obs_date.year, int(r.value), r.observation_id < 100) for r in merged.collect()}
    assert merged.count() == 6
    assert found == {("A", 2000, 9, True), ("A", 2001, 5, True), ("B", 2000, 3, True), (None, 2000, 4, True), (None, 2000, 8, False), ("C", 2000, 7, False)}
    parts = incremental.upsert(incremental.collapse_stored(stored), batch, run, first_new_id=100)
    assert {tuple(r) for r in parts.collect()} == {tuple(r) for r in merged.collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = incremental.upsert(stored, batch, run, first_new_id=100)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(region_id" not in plan


def test_snapshot_export(spark, tmp_path):
    schema = "region_id string, obs_date date, fed_funds_rate double, is_recession double, cpi_yoy double"
    ids = [" R1 ", "", None, 'say "hi"', "two\nlines", "a,b"]
    first = spark.createDataFrame([("old", dt.date(2019, 1, 1), 1.0, 0.0, 1.0)], schema)
    second = spark.createDataFrame([(x, dt.date(2020, 1, 1 + i), 2.5, 1.0, None) for i, x in enumerate(ids)], schema)
    for frame in (first, second):
        snapshot_csv.write_snapshot_csv(frame, str(tmp_path / "export"))
    back = snapshot_csv.read_snapshot_csv(spark, str(tmp_path / "export"))
    assert sorted(back.collect(), key=lambda r: r.obs_date) == second.collect()
    wide = snapshot_csv.conform_snapshot(back).first()
    assert (wide.unemployment, wide.is_recession, float(wide.fed_funds_rate)) == (None, 1, 2.5)


def test_same_period_change(spark):
    quarters = [("Q", dt.date(2019, 1, 1), 10), ("Q", dt.date(2019, 7, 1), 20), ("Q", dt.date(2020, 1, 1), 11), ("Q", dt.date(2020, 4, 1), 12)]
    weeks = [("W", dt.date(2019, 3, 2), 10), ("W", dt.date(2019, 3, 9), 20), ("W", dt.date(2020, 2, 29), 15), ("W", dt.date(2020, 3, 14), 30)]
    rows = [("R", s, d, v) for s, d, v in [*quarters, *weeks, ("M", dt.date(2020, 1, 1), 5)]]
    facts = spark.createDataFrame(rows, "region_id string, series_id string, obs_date date, value int").withColumn("value", F.col("value").cast("decimal(12,4)"))
    series = spark.createDataFrame([("Q", " quarterly"), ("W", "Weekly, Ending Saturday"), ("M", "Monthly")], "series_id string, frequency string")
    got = {(r.series_id, r.obs_date): (r.base_date, r.yoy and float(r.yoy)) for r in yoy.yoy_same_period(facts, series).collect()}
    assert len(got) == 8
    assert got["Q", dt.date(2020, 1, 1)] == (dt.date(2019, 1, 1), 10.0)
    assert got["Q", dt.date(2020, 4, 1)] == (None, None)
    assert got["W", dt.date(2020, 2, 29)] == (dt.date(2019, 3, 2), 50.0)
    assert got["W", dt.date(2020, 3, 14)] == (None, None)


def test_cluster_needs_a_shared_folder():
    from monthline.session import work_dir

    class Conf:
        def get(self, name, default=None):
            return "spark://host:7077" if name == "spark.master" else default

    class Session:
        conf = Conf()

        @property
        def sparkContext(self):
            raise RuntimeError

    with pytest.raises(ValueError):
        work_dir(Session())
