"""Plan shape: built-in expressions only, no single-partition windows, filters and columns pushed to scans."""

import os
import re

import pytest

from monthline.plans import dashboard, loading, profiles, replies
from tests.conftest import data_root

JOBS = [
    dashboard.dashboard_view,
    dashboard.pivot_fixed,
    dashboard.yoy_decimal,
    dashboard.yoy_calendar_lag,
    dashboard.flag_episodes,
    dashboard.latest_kpis,
    dashboard.dashboard_batch_requests,
    replies.validate_payloads,
    replies.clean_observations,
    replies.quality_report,
    replies.late_rows_report,
    loading.high_water_marks,
    loading.plan_fetch,
    profiles.series_coverage,
    profiles.gap_months,
    profiles.approx_value_quantiles,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition(spark, job):
    plan = plan_of(job(spark, os.path.join(data_root(), "sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    assert "SinglePartition" not in plan


def test_role_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(dashboard.pivot_fixed(spark, os.path.join(data_root(), "sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*In\(series_id, \[CPIX,JOBLESS,POLRATE,RECIND\]", plan)
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "loaded_at" not in schema and "observation_id" not in schema
