"""Each query against the SQL statement of its expected rows, run in DuckDB over the same tables."""

import pytest

from monthline.plans import dashboard, history, insight, loading, profiles, replies
from tests.compare import assert_same_rows

CASES = [
    (dashboard.dashboard_view, dashboard.DASHBOARD_VIEW_SQL),
    (dashboard.pivot_fixed, dashboard.PIVOT_FIXED_SQL),
    (dashboard.pivot_dynamic, dashboard.PIVOT_DYNAMIC_SQL),
    (dashboard.analytics_snapshot, dashboard.ANALYTICS_SNAPSHOT_SQL),
    (dashboard.yoy_decimal, dashboard.YOY_DECIMAL_SQL),
    (dashboard.yoy_float, dashboard.YOY_FLOAT_SQL),
    (dashboard.yoy_calendar_lag, dashboard.YOY_CALENDAR_LAG_SQL),
    (dashboard.filter_year_range, dashboard.FILTER_YEAR_RANGE_SQL),
    (dashboard.dashboard_table, dashboard.FILTER_YEAR_RANGE_SQL),
    (dashboard.indicator_lines, dashboard.INDICATOR_LINES_SQL),
    (dashboard.flag_episodes, dashboard.FLAG_EPISODES_SQL),
    (dashboard.flag_episodes_open, dashboard.FLAG_EPISODES_OPEN_SQL),
    (dashboard.episode_summary, dashboard.EPISODE_SUMMARY_SQL),
    (dashboard.phillips_points, dashboard.PHILLIPS_POINTS_SQL),
    (dashboard.latest_complete_point, dashboard.LATEST_COMPLETE_POINT_SQL),
    (dashboard.latest_kpis, dashboard.LATEST_KPIS_SQL),
    (dashboard.year_bounds, dashboard.YEAR_BOUNDS_SQL),
    (dashboard.tail_preview, dashboard.TAIL_PREVIEW_SQL),
    (dashboard.dashboard_datasets, dashboard.DASHBOARD_DATASETS_SQL),
    (dashboard.dashboard_batch_requests, dashboard.DASHBOARD_BATCH_REQUESTS_SQL),
    (dashboard.phillips_curve_fit, dashboard.PHILLIPS_CURVE_FIT_SQL),
]
CASES += [(getattr(m, n), getattr(m, n.upper() + "_SQL")) for m in (loading, profiles, replies, history, insight) for n in getattr(m, "SQL_CHECKED", [])]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, folder):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    places = 4 if query.__name__ == "phillips_curve_fit" else 6
    assert_same_rows(query(spark, base), base, sql, places=places)
