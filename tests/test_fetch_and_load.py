"""The whole scheduled run against a made-up API that honours the start date and fails for one series."""

import datetime as dt
import json

from monthline.plans import loaders
from monthline.session import run_dir
from monthline.sources.store import VERSIONED_FACTS, Store

DATES = [f"2020-{m:02d}-01" for m in range(1, 13)]


class FakeApi:
    """Made up for the test: twelve months of each series; the unemployment rate cannot be had."""

    def __call__(self, region_id, series_id, start):
        if series_id == "JOBLESS":
            return None, None, "TimeoutError: timed out"
        return 200, json.dumps({"observations": [{"date": d, "value": "1.23455"} for d in DATES if d >= start]}), None


def test_run_resumes_lands_loads_and_publishes(spark):
    run = dt.datetime(2026, 1, 1)
    start = spark.createDataFrame([(7, "R1", "CPIX", dt.date(2020, 6, 1), None, run, run, None, None)], VERSIONED_FACTS)
    pairs = spark.createDataFrame([("R1", x) for x in ("POLRATE", "JOBLESS", "UNLISTED")], "region_id string, series_id string")
    store, seen = Store(spark, run_dir(spark, "fetch-test")), []
    for day, expected in ((1, {"POLRATE": "loaded", "CPIX": "loaded", "JOBLESS": "failed"}), (2, {"POLRATE": "empty", "CPIX": "empty", "JOBLESS": "failed"})):
        got = loaders.fetch_and_load(spark, FakeApi(), pairs, start, store, run_dir(spark, "fetch-work"), run_ts=dt.datetime(2026, 9, day), view_name="published")
        assert {r.series_id: r.decision for r in got.statuses.collect()} == expected
        seen.append({tuple(r) for r in got.observations.collect()})
    assert seen[0] == seen[1] and len(seen[0]) == len({r[0] for r in seen[0]}) == 12 + 6 + 1
    assert {str(r[4]) for r in seen[0]} == {"None", "1.2346"}
    landed = spark.read.parquet(f"{store.root}/{loaders.LANDED}")
    assert landed.count() == landed.select("response_id").distinct().count() == 6
    assert landed.where("series_id = 'JOBLESS' and error like 'Timeout%' and landed_at is not null").count() == 2
    assert spark.table("published").where("fed_funds_rate is not null").count() == 12
