"""Small hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt
import re
import time
from decimal import Decimal

from pyspark.sql import functions as F

from monthline.operators import dashboard, episodes, incremental, payloads, quality, wide, yoy

D = dt.date
OBS = "region_id string, series_id string, obs_date date, value decimal(12,4)"


def months(n, start=(2000, 1)):
    y, m = start
    out = []
    for _ in range(n):
        out.append(D(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_yoy_rounding_forms(spark):
    ds = months(13)
    rows = [("R", "CPIX", d, Decimal("800")) for d in ds[:12]] + [("R", "CPIX", ds[12], Decimal("801"))]
    obs = spark.createDataFrame(rows, OBS)
    exact = yoy.yoy_decimal(obs).where(F.col("obs_date") == ds[12]).first()
    flt = yoy.yoy_float(obs).where(F.col("obs_date") == ds[12]).first()
    assert exact.yoy == Decimal("0.13")  # half away from zero
    assert flt.yoy == 0.12  # ties to even


def test_zero_base_and_missing_month(spark):
    ds = months(15)
    del ds[1]  # the second month is absent from every series
    rows = [("R", "CPIX", d, Decimal(100 + i)) for i, d in enumerate(ds)]
    rows[0] = ("R", "CPIX", ds[0], Decimal("0"))
    obs = spark.createDataFrame(rows, OBS)
    row_lag = {r.obs_date: r for r in yoy.yoy_decimal(obs).collect()}
    assert row_lag[ds[12]].base == Decimal("0") and row_lag[ds[12]].yoy is None
    # month 14 compares with month 1 under row lag; under calendar lag it has no base
    cal = {r.obs_date: r for r in yoy.yoy_calendar_lag(obs).collect()}
    assert cal[ds[12]].base is None and cal[ds[13]].base == rows[1][3]


def test_episodes_example(spark):
    ds = months(8)
    flags = [1, 1, 0, 1, None, 0, 1, 1]
    w = spark.createDataFrame(
        [("R", d, f) for d, f in zip(ds, flags)], "region_id string, obs_date date, is_recession smallint"
    )
    closed = sorted((r.start_date, r.end_date) for r in episodes.flag_episodes(w).collect())
    assert closed == [(ds[0], ds[2]), (ds[3], ds[4])]
    opened = sorted((r.start_date, r.end_date) for r in episodes.flag_episodes(w, include_open=True).collect())
    assert opened == [(ds[0], ds[2]), (ds[3], ds[4]), (ds[6], None)]
    summary = episodes.episode_summary(w).first()
    assert (summary.n_episodes, summary.n_rows) == (2, 3)


def test_kpis_mix_months_and_latest_point(spark):
    schema = "region_id string, obs_date date, fed_funds_rate decimal(12,4), cpi_yoy decimal(20,2), unemployment decimal(12,4), is_recession smallint"
    rows = [
        ("R", D(2026, 4, 1), Decimal("3.625"), Decimal("3.78"), Decimal("4.25"), 0),
        ("R", D(2026, 5, 1), None, None, Decimal("4.3"), 0),
    ]
    w = spark.createDataFrame(rows, schema)
    k = dashboard.latest_kpis(w).first()
    assert (k.rate_label, k.inflation_label, k.unemployment_label) == ("3.63%", "3.78%", "4.3%")
    assert k.month_label == "May 2026" and k.cpi_yoy == Decimal("3.78")
    p = dashboard.latest_complete_point(w).first()
    assert p.obs_date == D(2026, 4, 1) and p.label == "Apr 2026"


def _replies(spark, bodies, series="POLRATE"):
    rows = [(i, "R", series, D(1950, 1, 1), dt.datetime(2026, 7, 9, i), dt.datetime(2026, 7, 9, i), 200, b, None)
            for i, b in enumerate(bodies)]
    schema = ("response_id bigint, region_id string, series_id string, requested_start date, fetched_at timestamp_ntz,"
              " landed_at timestamp_ntz, http_status int, body string, error string")
    return payloads.parse_replies(spark.createDataFrame(rows, schema))


def test_reply_statuses_and_values(spark):
    # made-up reply bodies for the test
    bodies = [
        None,
        '{"observations":[1,',
        "[1]",
        '{"error":"x"}',
        '{"observations":[]}',
        '{"observations":[{"date":"2020-01-01","value":"1.5","x":1},{"date":"2020-02-01","value":"."},'
        '{"date":"2020-03-01","value":""},{"date":"2020-04-01","value":"NaN"},{"date":"2020-05-01","value":"1d"},'
        '{"date":"2020-06-01","value":"1e3"},{"date":"2020-07-01","value":" 4.5"},{"date":"2020-08-01","value":15561},'
        '{"date":null,"value":"2"}]}',
        '{"observations":[{"date":"2020-02-30","value":"1"}]}',
    ]
    r = _replies(spark, bodies)
    status = {x.response_id: x.status for x in payloads.validate_payloads(r).collect()}
    assert status == {0: "no_body", 1: "not_json", 2: "not_object", 3: "no_observations", 4: "empty", 5: "ok", 6: "ok"}
    clean = {x.obs_date.month: x.value for x in payloads.clean_observations(r).collect()}
    assert clean == {1: 1.5, 2: None, 3: None, 4: None, 5: None, 6: 1000.0, 7: 4.5, 8: 15561.0}
    failed = payloads.parse_obs_date(r).where("response_id = 6").first()
    assert failed.date_status == "malformed" and failed.response_failed


def test_value_range_samples_and_gate(spark):
    vals = ["0", "25", ".", "26", "-1", "30", "40"]
    body = '{"observations":[' + ",".join(
        f'{{"date":"2020-{i + 1:02d}-01","value":"{v}"}}' for i, v in enumerate(vals)) + "]}"
    rules = spark.createDataFrame([("POLRATE", 800, 0.0, 25.0)], "series_id string, min_rows int, lo double, hi double")
    m = quality.batch_measures(_replies(spark, [body]), rules)
    c = quality.check_value_range(m).first()
    assert c.n_violations == 4 and c.samples == [26.0, -1.0, 30.0]
    v = quality.verdicts(m).first()
    assert not v.full_passed and not v.basic_passed  # 1 of 7 missing is above 5%


def test_upsert_example(spark):
    keys = ["region_id", "series_id", "obs_date"]
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    target = spark.createDataFrame(
        [(i + 1, "R", "S", D(2020, i + 1, 1), Decimal(i + 1), t0, t0) for i in range(3)],
        "observation_id bigint, region_id string, series_id string, obs_date date, value decimal(12,4),"
        " loaded_at timestamp_ntz, updated_at timestamp_ntz",
    )
    batch = spark.createDataFrame(
        [("R", "S", D(2020, 2, 1), None), ("R", "S", D(2020, 3, 1), Decimal(3)), ("R", "S", D(2020, 4, 1), Decimal(4))],
        OBS,
    )
    out = {r.obs_date.month: r for r in incremental.upsert(target, batch, t1).collect()}
    assert [out[m].value for m in (1, 2, 3, 4)] == [Decimal(1), None, Decimal(3), Decimal(4)]
    assert [out[m].updated_at for m in (1, 2, 3, 4)] == [t0, t1, t1, t1]
    assert [out[m].loaded_at for m in (1, 2, 3, 4)] == [t0, t0, t0, t1]
    assert len({r.observation_id for r in out.values()}) == 4
    again = incremental.upsert(incremental.upsert(target, batch, t1), batch, t1)
    assert sorted((r.obs_date, r.value) for r in again.collect()) == sorted((r.obs_date, r.value) for r in out.values())
    assert keys


def test_plan_fetch_start_dates(spark):
    obs = spark.createDataFrame(
        [(1, "R", "A", D(2020, 3, 1), None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))],
        "observation_id bigint, region_id string, series_id string, obs_date date, value decimal(12,4),"
        " loaded_at timestamp_ntz, updated_at timestamp_ntz",
    )
    resp = spark.createDataFrame([("R", "B"), ("R", "X")], "region_id string, series_id string")
    series = spark.createDataFrame([("A",), ("B",)], "series_id string")
    plan = {r.series_id: r.start_text for r in incremental.plan_fetch(obs, resp, series).collect()}
    assert plan == {"A": "2020-03-02", "B": "1950-01-01"}
    back = {r.series_id: r.start_text for r in incremental.plan_fetch(obs, resp, series, lookback_months=12).collect()}
    assert back["A"] == "2019-03-02"
    month_end = obs.withColumn("obs_date", F.lit(D(2020, 3, 30)))
    clipped = {r.series_id: r.start_text for r in incremental.plan_fetch(month_end, resp, series, lookback_months=1).collect()}
    assert clipped["A"] == "2020-02-29"  # the day after, 31 March, moved back a month and clipped


def test_pivot_dynamic_rejects_repeated_keys(spark):
    rows = [(1, "R", "A", D(2020, 1, 1), Decimal(1)), (2, "R", "A", D(2020, 1, 1), Decimal(2))]
    obs = spark.createDataFrame(rows, "observation_id bigint, region_id string, series_id string, obs_date date, value decimal(12,4)")
    try:
        wide.pivot_dynamic(obs)
    except ValueError:
        pass
    else:
        raise AssertionError("repeated key was accepted")
    ok = wide.pivot_dynamic(obs.where("observation_id = 1").unionByName(obs.where("observation_id = 1")))
    assert ok.columns == ["region_id", "obs_date", "A"] and ok.count() == 1
    assert "hashpartitioning(observation_id" not in ok._jdf.queryExecution().executedPlan().toString()


def test_nowcast_learns_a_clear_signal(spark):
    """Made-up monthly history in which the flag follows rising unemployment."""
    import math

    from monthline.operators.nowcast import recession_nowcast

    rows = []
    for r in range(4):
        for i, d in enumerate(months(360, (1990, 1))):
            u = 5 + 2 * math.sin((i + 7 * r) / 9.0)
            u_prev = 5 + 2 * math.sin((i - 12 + 7 * r) / 9.0)
            flag = 1 if u - u_prev > 1.0 else 0
            rows.append((f"R{r}", d, Decimal("2.5"), Decimal(str(round(2 + math.cos(i / 5.0), 2))),
                         Decimal(str(round(u, 4))), flag))
    schema = ("region_id string, obs_date date, fed_funds_rate decimal(12,4), cpi_yoy decimal(20,2),"
              " unemployment decimal(12,4), is_recession smallint")
    result = recession_nowcast(spark.createDataFrame(rows, schema), dt.date(2010, 1, 1))
    assert result.holdout_auc > 0.9
    assert result.scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert result.scores.count() == 4 * 120


def test_default_rules_match_the_rules_table(spark, sf001):
    from monthline.catalog import DEFAULT_ROLES, default_rules
    from monthline.sources.tables import read_table

    roles = list(DEFAULT_ROLES.wide_names())
    table = read_table(spark, sf001, "series_rules").where(F.col("series_id").isin(roles))
    assert sorted(default_rules(spark).collect()) == sorted(table.collect())


def test_bad_replies_stay_isolated(spark):
    """Made-up replies: broken ones next to good ones never change the good ones' rows."""
    from monthline.operators import incremental

    good = [
        '{"observations":[{"date":"2020-01-01","value":"1.5"},{"date":"2020-02-01","value":"2"}]}',
        '{"observations":[{"date":"2020-03-01","value":"3"}]}',
    ]
    bad = [
        '{"observations":[{"date":"2020-01-01","value":"1"',
        '{"observations":[{"date":"2020-13-01","value":"1"}]}',
        '{"observations":[{"date":"2020-04-01","value":"1e400"}]}',
        '{"observations":[{"date":"2020-05-01","value":"123456789.5"}]}',
        '"ok"',
    ]
    alone = _replies(spark, good)
    mixed = _replies(spark, good + bad)
    cols = ["response_id", "pos", "obs_date", "value"]
    a = payloads.clean_observations(alone).select(*cols)
    m = payloads.clean_observations(mixed).select(*cols).where(F.col("response_id") < len(good))
    assert sorted(a.collect()) == sorted(m.collect())
    series = spark.createDataFrame([("POLRATE",)], "series_id string")
    decisions = {r.response_id: (r.decision, r.reason) for r in incremental.batch_decisions(mixed, series).collect()}
    assert decisions[0] == ("loaded", None) and decisions[1] == ("loaded", None)
    assert decisions[2] == ("unusable", "not_json")
    assert decisions[3] == ("unusable", "malformed_date")
    assert decisions[4] == ("rejected", "overflow") and decisions[5] == ("rejected", "overflow")
    assert decisions[6] == ("unusable", "not_object")


def test_keep_last_repairs_a_repeated_date(spark):
    """Made-up reply repeating a date: rejected by default, repaired with keep-last."""
    from monthline.operators import incremental

    body = ('{"observations":[{"date":"2020-01-01","value":"1"},{"date":"2020-02-01","value":"2"},'
            '{"date":"2020-01-01","value":"9"}]}')
    r = _replies(spark, [body])
    series = spark.createDataFrame([("POLRATE",)], "series_id string")
    default = incremental.batch_decisions(r, series).first()
    assert (default.decision, default.reason) == ("rejected", "duplicate_date")
    repaired = incremental.batch_decisions(r, series, repeated_dates="keep_last")
    assert repaired.first().decision == "loaded"
    rows = incremental.latest_per_key(incremental.applied_rows(repaired)).collect()
    assert sorted((x.obs_date.month, float(x.value)) for x in rows) == [(1, 9.0), (2, 2.0)]


def test_dashboard_datasets_share_one_persisted_input(spark, sf0001):
    from monthline.sources.tables import read_table

    view = wide.dashboard_view(read_table(spark, sf0001, "observations"))
    ds = dashboard.dashboard_datasets(view, 1970, None, persist=True)
    sizes = {r.region_id: r for r in ds.summary.collect()}
    lines = {r.region_id: r.n for r in ds.lines.where("value IS NOT NULL").groupBy("region_id").agg(F.count("*").alias("n")).collect()}
    points = {r.region_id: r.n for r in ds.points.groupBy("region_id").agg(F.count("*").alias("n")).collect()}
    assert all(sizes[k].n_line_values == v for k, v in lines.items())
    assert all(sizes[k].n_points == points.get(k, 0) for k in sizes)
    assert "InMemoryRelation" in ds.points._jdf.queryExecution().optimizedPlan().toString()
    ds.rows.unpersist()


def test_gate_reports_failed_checks(spark):
    """Made-up replies: one repeats a date, one has too many missing values, one is empty, one passes."""
    bodies = [
        '{"observations":[{"date":"2020-01-01","value":"1"},{"date":"2020-01-01","value":"2"}]}',
        '{"observations":[{"date":"2020-01-01","value":"."},{"date":"2020-02-01","value":"2"}]}',
        '{"observations":[{"date":null,"value":"1"}]}',
        '{"observations":[{"date":"2020-03-01","value":"3"}]}',
    ]
    rules = spark.createDataFrame([], "series_id string, min_rows int, lo double, hi double")
    kept, skipped = quality.quality_gate_skip(quality.batch_measures(_replies(spark, bodies), rules))
    report = {r.response_id: sorted(r.failed_checks) for r in skipped.collect()}
    assert report == {0: ["duplicate_dates"], 1: ["null_ratio"], 2: ["not_empty"]}
    assert [(r.response_id, r.pos) for r in kept.collect()] == [(3, 0)]


def test_keep_last_per_date_of_a_long_reply(spark):
    """20,000 elements over 10,000 dates: seconds if the work grows with the length, minutes if with its square."""
    elements = "transform(sequence(0, 19999), i -> struct(i AS pos, date_add(date'1990-01-01', i % 10000) AS obs_date))"
    reply = spark.range(1).select(F.expr(elements).alias("clean"))
    began = time.monotonic()
    kept = payloads.keep_last_per_date(reply, "clean").select(F.inline("clean")).agg(F.count("*"), F.min("pos"), F.count_distinct("obs_date")).first()
    assert tuple(kept) == (10_000, 10_000, 10_000)
    assert time.monotonic() - began < 60


def test_constraint_audit_deals_keys_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "FACTS_A_TASK", 10)
    rows = [(i, "R", "CPIX", d) for i, d in enumerate(months(50))]
    rows += [rows[0], (99, *rows[1][1:])]  # an exact replay, and a key held by two ids
    facts = spark.createDataFrame(rows, "observation_id bigint, region_id string, series_id string, obs_date date")
    series = spark.createDataFrame([("CPIX", "Prices", "Index", "M")], "series_id string, series_name string, units string, frequency string")
    found = quality.check_constraints(facts, series)
    assert [(r.check_name, r.obs_date, r.n) for r in found.collect()] == [("repeated_key", rows[1][3], 2)]
    dealt = re.findall(r"Exchange hashpartitioning\(region_id#\d+, series_id#\d+, obs_date#\d+, (\d+)\)", found._jdf.queryExecution().executedPlan().toString())
    assert set(dealt) == {"6"}
