"""Comparisons over windows of every length, and the store that answers them once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citypulse.operators import baselines, facts, intraday, windows
from citypulse.plans import jobs
from tests.conftest import assert_rows_match, spark_rows


@pytest.fixture(scope="module")
def city_days(spark, sf_small):
    return jobs.stored_facts(spark, sf_small)


def _calls(city_days, tool, parameter):
    return city_days.select(F.lit(tool).alias("tool_name"), "city_id", "dt", F.lit(parameter).alias("parameter"))


@pytest.mark.parametrize("tool, parameter", [("compare_recent_baseline", 3), ("compare_recent_baseline", 28),
                                             ("compare_same_weekday_baseline", 2), ("compare_same_weekday_baseline", 8)])
def test_sales_comparisons_equal_a_window_of_that_length(spark, city_days, tool, parameter):
    direct = baselines.recent_baseline if "recent" in tool else baselines.same_weekday_baseline
    want = direct(facts.daily_sales(city_days), parameter).select(
        "city_id", "dt", F.col("total_sales").alias("current_sales"), F.col("baseline").alias("baseline_sales"),
        F.col("pct_change").alias("delta_pct"))
    got = windows.answer_calls(_calls(city_days, tool, parameter), city_days)
    assert_rows_match(spark_rows(got), spark_rows(want), ["city_id", "dt"])


@pytest.mark.parametrize("lookback", [3, 21])
def test_notable_hours_equal_a_window_of_that_length(spark, city_days, lookback):
    got = windows.answer_calls(_calls(city_days, "detect_intraday_shift", lookback), city_days).select(
        "city_id", "dt", F.posexplode("notable_hours").alias("rank", "h")).select("city_id", "dt", F.col("rank") + 1, "h.*")
    got = spark_rows(got.toDF("city_id", "dt", "rank", "hour", "share_pct", "baseline_pct", "delta_pct"))
    assert_rows_match(got, spark_rows(intraday.intraday_shift(city_days, lookback)), ["city_id", "dt", "rank"])


def test_each_answer_is_computed_once_per_build(spark, city_days, tmp_path):
    days = [("compare_recent_baseline", 0, dt.date(2024, 5, 1), 7), ("compare_recent_baseline", 0, dt.date(2031, 1, 1), 7),
            ("detect_intraday_shift", 99, dt.date(2024, 5, 1), 7)]
    calls = spark.createDataFrame(days, "tool_name string, city_id long, dt date, parameter int")
    first = spark_rows(windows.cached_answers(spark, str(tmp_path), calls.limit(2), city_days, "one"))
    assert [r["cache_hit"] for r in first] == [False, False] and {r["found"] for r in first} == {True, False}
    nothing = city_days.where("false")  # a stored answer needs no facts
    again = spark_rows(windows.cached_answers(spark, str(tmp_path), calls, nothing, "one"))
    assert sorted(r["cache_hit"] for r in again) == [False, True, True]
    kept = {r["dt"]: r | {"cache_hit": True} for r in first}
    assert all(r == kept[r["dt"]] for r in again if r["cache_hit"])
    assert not any(r["cache_hit"] for r in spark_rows(windows.cached_answers(spark, str(tmp_path), calls, city_days, "two")))
