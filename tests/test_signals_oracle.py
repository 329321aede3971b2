"""Fact, baseline and signal jobs against their SQL specifications in DuckDB."""

from __future__ import annotations

import pytest

from citypulse.operators import signals_sql as q
from citypulse.plans import jobs
from tests.conftest import assert_rows_match, duck_rows, spark_rows

CASES = [
    (jobs.sales_facts, q.SALES_FACTS_SQL, ["city_id", "dt"]),
    (jobs.inventory_facts, q.INVENTORY_FACTS_SQL, ["city_id", "dt"]),
    (jobs.pricing_facts, q.PRICING_FACTS_SQL, ["city_id", "dt"]),
    (jobs.promotion_facts, q.PROMOTION_FACTS_SQL, ["city_id", "dt"]),
    (jobs.weather_facts, q.WEATHER_FACTS_SQL, ["city_id", "dt"]),
    (jobs.calendar_facts, q.CALENDAR_FACTS_SQL, ["city_id", "dt"]),
    (jobs.tag_holidays, q.TAG_HOLIDAYS_SQL, ["dt"]),
    (jobs.expected_sales, q.EXPECTED_SALES_SQL, ["city_id", "dt"]),
    (jobs.recent_baseline, q.RECENT_BASELINE_SQL, ["city_id", "dt"]),
    (jobs.same_weekday_baseline, q.SAME_WEEKDAY_BASELINE_SQL, ["city_id", "dt"]),
    (jobs.period_changes, q.PERIOD_CHANGES_SQL, ["city_id", "dt"]),
    (jobs.build_signals, q.BUILD_SIGNALS_SQL, ["city_id", "dt"]),
    (jobs.triggered_days_by_priority, q.TRIGGERED_DAYS_SQL, ["rank"]),
    (jobs.materiality_check, q.MATERIALITY_SQL, ["city_id", "dt"]),
    (jobs.signal_evidence, q.SIGNAL_EVIDENCE_SQL, ["city_id", "dt"]),
    (jobs.city_timeline, q.CITY_TIMELINE_SQL, ["city_id", "dt"]),
    (jobs.forecast_signals, q.FORECAST_SIGNALS_SQL, ["city_id", "dt"]),
    (jobs.restated_signals, q.RESTATED_SIGNALS_SQL, ["city_id", "dt"]),
    (jobs.stockout_impact, q.STOCKOUT_IMPACT_SQL, ["city_id", "dt"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    got = spark_rows(job(spark, base))
    want = duck_rows(base, sql)
    assert_rows_match(got, want, keys)


def test_triggered_days_oldest_first(spark, sf_small):
    got = spark_rows(jobs.triggered_days(spark, sf_small))
    want = duck_rows(sf_small, q.TRIGGERED_OLDEST_FIRST_SQL)
    assert_rows_match(got, want, ["city_id", "dt"])


def test_context_lookups_cover_every_city_day(spark, sf_small):
    n = jobs.sales_facts(spark, sf_small).count()
    for job in (jobs.inventory_context, jobs.pricing_context, jobs.promotions_context,
                jobs.calendar_weather_context, jobs.grade_signals):
        rows = spark_rows(job(spark, sf_small))
        assert len(rows) == n
    graded = spark_rows(jobs.grade_signals(spark, sf_small))
    quality = {"same_weekday_4w": "strong", "recent_7d": "usable",
               "insufficient_history": "insufficient"}
    assert all(r["baseline_quality"] == quality[r["goal_method"]] for r in graded)
