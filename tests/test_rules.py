"""Rules checked on small rows built here, including odd ones.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from citypulse.operators import audits, baselines, facts
from citypulse.sources.panel import PANEL_SCHEMA, current_rows, scoped_rows

HOURS = 24


def _hours(total, n=HOURS):
    return [total / n] * n if n else []


def _row(city, store, product, day, amount, at, hours=None, stock=None, discount=1.0,
         holiday=0, activity=0, stock_cnt=0):
    return (city, store, 1, 1, 1, 1, product, day, amount,
            _hours(amount) if hours is None else hours, stock_cnt,
            [0] * HOURS if stock is None else stock, discount, holiday, activity,
            1.0, 20.0, 50.0, 2.0, at)


T0 = dt.datetime(2024, 5, 2, 8, 0)
T1 = dt.datetime(2024, 5, 3, 8, 0)


@pytest.fixture(scope="module")
def panel(spark):
    rows = [
        _row(1, 10, 100, "2024-05-01", 10.0, T0),
        _row(1, 10, 100, "2024-05-01", 10.0, T0),                 # exact repeat
        _row(1, 10, 101, "2024-05-01", 5.0, T0),
        _row(1, 10, 101, "2024-05-01", 7.0, T1),                  # correction, later wins
        _row(1, 11, 100, "2024-05-01", 0.0, T0, stock_cnt=16),
        _row(1, 11, 102, "2024-05-01", 3.0, T0, hours=None, discount=float("nan")),
        _row(1, 12, 100, "2024-05-01", 4.0, T0, hours=_hours(4.0, 23)),   # short array
        _row(1, 12, 101, "2024-05-01", 6.0, T0, discount=0.4, activity=1, stock_cnt=8),
        _row(1, 13, 100, "2024/05/01", 99.0, T0),                 # malformed dates
        _row(1, 13, 101, " 2024-05-01", 99.0, T0),
        _row(1, 13, 102, "01-05-2024", 99.0, T0),
        _row(1, 13, 103, "", 99.0, T0),
        _row(18, 20, 100, "2024-05-01", 99.0, T0),                # out of scope
    ]
    rows[5] = rows[5][:9] + (None,) + rows[5][10:]               # null hourly array
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_current_rows_keep_latest_delivery(panel):
    cur = {(r["store_id"], r["product_id"]): r["sale_amount"]
           for r in current_rows(panel).collect()}
    assert cur == {(10, 100): 10.0, (10, 101): 7.0, (11, 100): 0.0, (11, 102): 3.0,
                   (12, 100): 4.0, (12, 101): 6.0}


def test_facts_follow_the_counting_rules(panel):
    row = facts.city_day_facts(current_rows(panel), scoped_rows(panel)).collect()
    assert len(row) == 1
    r = row[0]
    assert r["total_sales"] == pytest.approx(30.0)
    assert r["store_count"] == 3
    assert r["product_count"] == 6                      # rows, not distinct products
    assert r["active_product_count"] == 5
    assert r["avg_sales_per_product"] == pytest.approx(5.0)
    # rows without a 24-element array (null or 23 long) add nothing to the hourly sums
    assert sum(r["hourly_sales"]) == pytest.approx(10.0 + 7.0 + 0.0 + 6.0)
    assert r["stockout_product_count"] == 2 and r["severe_stockout_product_count"] == 2
    assert r["full_stockout_product_count"] == 1
    assert r["stockout_product_rate"] == pytest.approx(2 / 6)
    # NaN discount is null: skipped by the mean, counted in neither threshold
    assert r["avg_discount"] == pytest.approx((1 + 1 + 1 + 1 + 0.4) / 5)
    assert r["discounted_product_count"] == 1 and r["deep_discounted_product_count"] == 1
    assert r["discounted_product_rate"] == pytest.approx(1 / 6)
    assert r["activity_sales"] == pytest.approx(6.0)
    assert r["activity_sales_share"] == pytest.approx(6.0 / 30.0)


def _goals(spark, rows):
    return spark.createDataFrame(rows, "city_id bigint, dt date, total_sales double, "
                                       "expected_sales double, goal_method string")


def _holidays(spark):
    return spark.createDataFrame([(1, " Labour Day", dt.date(2024, 5, 1), dt.date(2024, 5, 5)),
                                  (2, "other", dt.date(2024, 5, 3), dt.date(2024, 5, 3))],
                                 "holiday_id bigint, holiday_name string, start_date date, "
                                 "end_date date")


def test_expected_sales_counts_rows_not_days(spark):
    start = dt.date(2024, 4, 1)
    # Daily rows with a gap: days 0-9 and 20-29 (the gap is not filled).
    days = [start + dt.timedelta(days=i) for i in list(range(10)) + list(range(20, 30))]
    daily = spark.createDataFrame([(1, d, float(i + 1)) for i, d in enumerate(days)],
                                  "city_id bigint, dt date, total_sales double")
    got = {r["dt"]: r for r in baselines.expected_sales(daily).collect()}
    assert got[days[0]]["goal_method"] == "insufficient_history"
    assert got[days[2]]["goal_method"] == "insufficient_history"    # two earlier rows only
    assert got[days[3]]["goal_method"] == "recent_7d"
    assert got[days[3]]["expected_sales"] == pytest.approx((1 + 2 + 3) / 3)
    # Row 10 (the first after the gap) averages the 7 rows before it, whatever the gap.
    assert got[days[10]]["recent_7d_avg_sales"] == pytest.approx(sum(range(4, 11)) / 7)
    changed = daily.withColumn("total_sales", F.when(F.col("dt") == days[-1], 1e6)
                               .otherwise(F.col("total_sales")))
    again = {r["dt"]: r for r in baselines.expected_sales(changed).collect()}
    for d in days[:-1]:
        a, b = got[d]["expected_sales"], again[d]["expected_sales"]
        assert (a is None and b is None) or math.isclose(a, b)


def _brief(**over):
    base = {"headline": "City 1 drop", "confidence": "low", "situation": "s",
            "business_impact": "b", "most_likely_explanation": "x", "evidence_summary": [],
            "recommended_action": "y", "alternatives": [], "owner_function": "ops",
            "urgency": "low", "expected_benefit": "e",
            "monitoring_plan": {"metrics_to_watch": ["total_sales"], "review_horizon": "2 weeks",
                                "escalation_trigger": "t"},
            "unknowns": ["u"], "caveats": []}
    base.update(over)
    return base


BRIEF_SCHEMA = ("run_id string, brief struct<headline:string,confidence:string,situation:string,"
                "business_impact:string,most_likely_explanation:string,"
                "evidence_summary:array<string>,recommended_action:string,"
                "alternatives:array<string>,owner_function:string,urgency:string,"
                "expected_benefit:string,monitoring_plan:struct<metrics_to_watch:array<string>,"
                "review_horizon:string,escalation_trigger:string>,unknowns:array<string>,"
                "caveats:array<string>>, ledger_items int, inference_items int, external_items int")

CASES = [
    ("no_currency_terms", _brief(situation="Sales fell by $ 100 today"), False),
    ("no_currency_terms", _brief(situation="Revenue fell sharply"), True),
    ("no_currency_terms", _brief(caveats=["revenue of 1234 is estimated"]), False),
    ("no_currency_terms", _brief(business_impact="reported in USD"), False),
    ("no_currency_terms", _brief(business_impact="reported in usdx"), True),
    ("no_product_store_root_cause", _brief(most_likely_explanation="product availability fell"), False),
    ("no_product_store_root_cause", _brief(most_likely_explanation="a product-level view"), True),
    ("no_product_store_root_cause", _brief(recommended_action="check store #12"), False),
    ("no_product_store_root_cause", _brief(recommended_action="check store_5 first"), False),
    ("no_product_store_root_cause", _brief(recommended_action="check stored results"), True),
    ("headline_non_empty", _brief(headline="  \t "), False),
    ("headline_non_empty", _brief(headline="Decision brief parsing failed: x"), False),
    ("headline_non_empty", _brief(headline=None), False),
    ("confidence_calibration", _brief(confidence="high"), False),
    ("confidence_calibration", _brief(confidence=None), True),
    ("monitoring_plan_populated", _brief(monitoring_plan=None), False),
    ("monitoring_plan_populated", _brief(monitoring_plan={"metrics_to_watch": [],
                                                          "review_horizon": None,
                                                          "escalation_trigger": None}), False),
]


@pytest.mark.parametrize("check,brief,passed", CASES)
def test_audit_golden_cases(spark, check, brief, passed):
    df = spark.createDataFrame([("r1", brief, 4, 2, 0)], BRIEF_SCHEMA)
    assert audits.audit_one(df, check).first()["passed"] is passed


def test_score_is_exact_at_the_pass_boundary(spark):
    # Two high failures: 100 - 50 = 50 points, exactly 0.5, which passes.
    brief = _brief(situation="$5 lost", most_likely_explanation="product availability")
    df = spark.createDataFrame([("r1", brief, 4, 2, 0)], BRIEF_SCHEMA)
    r = audits.audit_score(df).first()
    assert r["score"] == 0.5 and r["passed"] is True
    assert r["failed_checks"] == ["no_currency_terms", "no_product_store_root_cause"]
    thin = spark.createDataFrame([("r2", _brief(unknowns=[]), 0, 0, 0)], BRIEF_SCHEMA)
    r2 = audits.audit_score(thin).first()
    assert r2["failed_checks"] == ["evidence_non_empty", "unknowns_when_thin_evidence"]
    assert r2["score"] == 0.85
