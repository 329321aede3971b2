"""Entry points for the city and fleet profiles. Each takes ``(spark, base)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.operators import baselines, calendar, facts, profiles
from citypulse.plans.jobs import city_day_facts, signal_table, stored_facts
from citypulse.session import materialize
from citypulse.sources.panel import load_current_panel
from citypulse.sources.records import read_table


def _daily(spark: SparkSession, base: str) -> DataFrame:
    return facts.daily_sales(city_day_facts(spark, base))


def fleet_summary(spark, base):
    return profiles.fleet_summary(_daily(spark, base))


def weekday_pattern(spark, base):
    return profiles.weekday_pattern(_daily(spark, base))


def holiday_calendar(spark, base):
    cal = calendar.calendar_facts(city_day_facts(spark, base),
                                  read_table(spark, base, "holiday_ranges"))
    return profiles.holiday_calendar(cal)


def city_normals(spark, base):
    return profiles.city_normals(_daily(spark, base))


def density_tiers(spark, base, high: int = profiles.DENSITY_HIGH, low: int = profiles.DENSITY_LOW):
    return profiles.density_tiers(facts.sales_facts(city_day_facts(spark, base)), high, low)


def city_quantiles(spark, base):
    # quartiles, weekday means and the index each read the daily totals: store them once
    return profiles.city_quantiles(materialize(_daily(spark, base)))


def city_overview(spark, base):
    return profiles.city_overview(signal_table(spark, base))


def signal_heatmap(spark, base):
    # The grid reads the signals twice (date span, then cells): store the city-day rows once.
    return profiles.signal_heatmap(materialize(signal_table(spark, base)))


def trigger_rates(spark, base):
    return profiles.trigger_rates(signal_table(spark, base))


def baseline_stability(spark, base):
    return profiles.baseline_stability(baselines.period_changes(_daily(spark, base)))


def driver_correlations(spark, base):
    return profiles.driver_correlations(city_day_facts(spark, base))


def segment_features(spark, base):
    return profiles.segment_features(stored_facts(spark, base))


def approx_store_sales_quantiles(spark, base):
    return profiles.approx_store_sales_quantiles(load_current_panel(spark, base))


def city_segments(spark, base):
    from citypulse.operators import segments
    return segments.city_segments(profiles.segment_features(stored_facts(spark, base)))
