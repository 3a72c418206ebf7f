"""The remote API as a table, against an API made up for the test that writes down what it is asked for."""

import datetime as dt
import json
import os

import pytest

from monthline.session import run_dir
from monthline.sources.remote_table import source_table


class NotingApi:
    """Made up for the test: three months of every series; the unemployment rate cannot be had."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, region_id, series_id, start):
        open(os.path.join(self.folder, f"{region_id} {series_id} {start}"), "w").close()
        if series_id == "JOBLESS":
            return None, None, "TimeoutError: timed out"
        values = {"2020-01-01": "1.23456789", "2020-02-01": ".", "2020-03-01": 4.50}
        return 200, json.dumps({"observations": [{"date": d, "value": v} for d, v in values.items() if d >= start] + [{"date": None, "value": "1"}]}), None


def test_filters_become_requests(spark, tmp_path):
    pairs = spark.createDataFrame([(r, s) for r in ("R1", "R2 ") for s in ("CPIX", "cpix", "POLRATE", "JOBLESS")] * 2, "region_id string, series_id string")
    table = source_table(spark, NotingApi(str(tmp_path)), pairs, run_dir(spark, "pairs"))
    assert not list(tmp_path.iterdir())
    got = table.where("series_id in ('CPIX', 'cpix') and obs_date > date'2020-01-31'").collect()
    wanted = [(r, s) for r in ("R1", "R2 ") for s in ("CPIX", "cpix")]
    assert sorted(x.name for x in tmp_path.iterdir()) == sorted(f"{r} {s} 2020-02-01" for r, s in wanted)
    assert sorted(map(tuple, got), key=str) == sorted([(r, s, dt.date(2020, m, 1), v) for r, s in wanted for m, v in ((2, None), (3, 4.5))], key=str)
    assert table.where("series_id = 'POLRATE' and region_id = 'R1'").count() == 3
    assert table.where("series_id = 'POLRATE' and obs_date >= date'2021-01-01'").count() == 0
    with pytest.raises(Exception, match="series JOBLESS of region"):
        table.collect()
