"""Properties: results ignore partitioning, each region equals a run on that region alone,
episodes never overlap, and value parsing agrees with a plain-Python statement of the rule."""

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from monthline.functions.values import numeral_to_double
from monthline.operators import episodes, wide
from monthline.sources.tables import read_table
from tests.conftest import data_root


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dashboard_view_ignores_partitioning(spark):
    obs = read_table(spark, os.path.join(data_root(), "odd"), "observations")
    base = wide.dashboard_view(obs)
    for n in (1, 3, 17):
        assert same(base, wide.dashboard_view(obs.repartition(n)))


def test_each_region_equals_its_own_run(spark):
    obs = read_table(spark, os.path.join(data_root(), "odd"), "observations")
    keyed = wide.dashboard_view(obs)
    regions = [r[0] for r in obs.select("region_id").distinct().collect()]
    for region in regions:
        alone = wide.dashboard_view(obs.where(F.col("region_id") == region).drop("region_id"), keys=())
        assert same(keyed.where(F.col("region_id") == region).drop("region_id"), alone)


def test_episodes_never_overlap(spark):
    view = wide.dashboard_view(read_table(spark, os.path.join(data_root(), "sf0.01"), "observations"))
    eps = episodes.flag_episodes(view, include_open=True)
    w = Window.partitionBy("region_id").orderBy("start_date")
    nxt = eps.withColumn("next_start", F.lead("start_date").over(w))
    assert nxt.where(F.col("end_date").isNull() & F.col("next_start").isNotNull()).count() == 0
    assert nxt.where(F.col("end_date") > F.col("next_start")).count() == 0
    assert eps.where(F.col("end_date") <= F.col("start_date")).count() == 0


_NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_rule(text):
    if text is None:
        return None
    t = text.strip("\t\n\x0b\x0c\r ")
    return float(t) if _NUMERAL.fullmatch(t) else None


_pieces = st.sampled_from(["0", "1", "12", ".", "-", "+", "e", "E", "5", " ", "\t", "d", "NaN", ",", "−", "inf", "x"])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(_pieces, max_size=6).map("".join), min_size=1, max_size=200))
def test_numeral_parsing_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", numeral_to_double(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        want = python_rule(t)
        assert got[i] == want, (t, got[i], want)


def python_episodes(dates, flags, include_open):
    """Brute force: walk the rows in order and cut runs of flag 1."""
    out, start = [], None
    for i, (d, f) in enumerate(zip(dates, flags)):
        if f == 1 and start is None:
            start = d
        elif f != 1 and start is not None:
            out.append((start, d))
            start = None
    if start is not None and include_open:
        out.append((start, None))
    return out


_flags = st.lists(st.sampled_from([0, 1, None, 2]), min_size=0, max_size=40)


@settings(max_examples=8, deadline=None)
@given(st.lists(_flags, min_size=1, max_size=4))
def test_episodes_match_brute_force(spark, per_region):
    import datetime as dt

    rows, want_closed, want_open = [], [], []
    for r, flags in enumerate(per_region):
        dates = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(len(flags))]
        rows += [(f"R{r}", d, f) for d, f in zip(dates, flags)]
        want_closed += [(f"R{r}", a, b) for a, b in python_episodes(dates, flags, False)]
        want_open += [(f"R{r}", a, b) for a, b in python_episodes(dates, flags, True)]
    w = spark.createDataFrame(rows, "region_id string, obs_date date, is_recession smallint")
    got_closed = sorted(tuple(r) for r in episodes.flag_episodes(w).collect())
    got_open = sorted(tuple(r) for r in episodes.flag_episodes(w, include_open=True).collect())
    assert got_closed == sorted(want_closed)
    assert got_open == sorted(want_open, key=lambda t: (t[0], t[1]))


def test_request_answers_match_per_range_datasets(spark):
    """Each logged request's answer equals dashboard_datasets run for that region and range alone."""
    import random

    from monthline.operators import dashboard

    view = wide.dashboard_view(read_table(spark, os.path.join(data_root(), "sf0.001"), "observations")).cache()
    regions = [r[0] for r in view.select("region_id").distinct().collect()]
    rng = random.Random(7)
    reqs = []
    for i in range(12):
        lo = rng.randint(1948, 2027)
        hi = lo + rng.randint(-2, 30)
        reqs.append((i, "s", rng.choice(regions), lo, hi, None))
    requests = spark.createDataFrame(
        reqs, "request_id bigint, session_id string, region_id string, year_lo int, year_hi int, requested_at timestamp_ntz"
    )
    answers = {r.request_id: r for r in dashboard.answer_chart_requests(requests, view).collect()}
    for i, _, region, lo, hi, _ in reqs:
        a = answers[i]
        if lo > hi:
            assert not a.valid and a.n_rows is None
            continue
        ds = dashboard.dashboard_datasets(view.where(F.col("region_id") == region), lo, hi).summary.collect()
        if not ds:
            assert (a.n_rows, a.n_episodes, a.n_points, a.latest_point_date) == (0, 0, 0, None)
        else:
            d = ds[0]
            assert (a.n_rows, a.n_episodes, a.n_points, a.latest_point_date) == (
                d.n_rows, d.n_episodes, d.n_points, d.latest_point_date
            ), (region, lo, hi)


def python_date_status(text):
    import datetime as dt

    if text is None or text == "":
        return "missing", None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return "ok", dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
        except ValueError:
            pass
    return "malformed", None


_date_texts = st.one_of(
    st.dates(min_value=__import__("datetime").date(1900, 1, 1)).map(lambda d: d.isoformat()),
    st.tuples(st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    ),
    st.sampled_from(["", " 2020-01-01", "2020-01-01 ", "07/01/2019", "2019/07/01", "2020-1-1", "2020-01-01T00:00"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_date_texts, min_size=1, max_size=150))
def test_date_status_matches_rule(spark, texts):
    from monthline.functions.values import date_status, iso_date

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.s, r.d) for r in df.select("i", date_status(F.col("t")).alias("s"), iso_date(F.col("t")).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_date_status(t), (t, got[i])
