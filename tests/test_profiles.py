"""Profile queries against their SQL specifications in DuckDB."""

from __future__ import annotations

import pytest

from citypulse.operators import profiles_sql as q
from citypulse.plans import profile_jobs as jobs
from tests.conftest import assert_rows_match, duck_rows, spark_rows

CASES = [
    (jobs.fleet_summary, q.FLEET_SUMMARY_SQL, []),
    (jobs.weekday_pattern, q.WEEKDAY_PATTERN_SQL, ["group"]),
    (jobs.holiday_calendar, q.HOLIDAY_CALENDAR_SQL, ["dt"]),
    (jobs.city_normals, q.CITY_NORMALS_SQL, ["city_id"]),
    (jobs.density_tiers, q.DENSITY_TIERS_SQL, ["tier"]),
    (jobs.city_quantiles, q.CITY_QUANTILES_SQL, ["city_id"]),
    (jobs.city_overview, q.CITY_OVERVIEW_SQL, ["city_id"]),
    (jobs.signal_heatmap, q.SIGNAL_HEATMAP_SQL, ["city_id", "dt"]),
    (jobs.trigger_rates, q.TRIGGER_RATES_SQL, ["city_id"]),
    (jobs.baseline_stability, q.BASELINE_STABILITY_SQL, ["city_id"]),
    (jobs.driver_correlations, q.DRIVER_CORRELATIONS_SQL, ["city_id", "driver"]),
    (jobs.segment_features, q.SEGMENT_FEATURES_SQL, ["city_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    assert_rows_match(spark_rows(job(spark, base)), duck_rows(base, sql), keys, rel=1e-7)


def test_approx_quantiles_within_rank_error(spark, sf_small):
    """Each approximate quantile's rank lies within 1% of the count of the exact rank."""
    got = {r["city_id"]: r for r in spark_rows(jobs.approx_store_sales_quantiles(spark, sf_small))}
    from citypulse.operators.signals_sql import CURRENT_PANEL_CTE
    sql = "WITH" + CURRENT_PANEL_CTE + """
    SELECT city_id, list(s ORDER BY s) AS v FROM (
      SELECT city_id, store_id, dt, sum(sale_amount) AS s FROM current_rows GROUP BY 1, 2, 3)
    GROUP BY city_id"""
    want = {r["city_id"]: r["v"] for r in duck_rows(sf_small, sql)}
    assert got.keys() == want.keys()
    for city, values in want.items():
        n = len(values)
        assert got[city]["store_days"] == n
        for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)]:
            v = got[city][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (city, name)
