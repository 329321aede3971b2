"""Entry points that read the stored tables under a folder and return one result each.

Every function takes ``(spark, base)``: ``base`` is the folder holding the tables as
``<name>.parquet``. The functions only compose the operators; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import baselines, calendar, facts, restatements, signals, stockouts
from citypulse.sources.panel import current_rows, load_current_panel, read_panel, scoped_rows, table_path
from citypulse.session import job_folder, materialize
from citypulse.sources import tables
from citypulse.sources.records import read_table

DEFAULT_BUILD_VERSION = "build-0001"


# ---- shared inputs -----------------------------------------------------------------------

def city_day_facts(spark: SparkSession, base: str) -> DataFrame:
    panel = read_panel(spark, table_path(base, "store_panel"))
    return facts.city_day_facts(current_rows(panel), scoped_rows(panel))


def stored_facts(spark: SparkSession, base: str) -> DataFrame:
    """City-day facts computed once and checkpointed to the shared checkpoint folder.

    Jobs that read the facts along several branches (evidence, investigations, grounding)
    start from this small stored table, so the raw panel is scanned and de-duplicated once
    per job, and a lost executor re-reads stored rows instead of recomputing the roll-up.
    """
    return materialize(city_day_facts(spark, base))


def goals(spark: SparkSession, base: str, fact_rows: DataFrame | None = None) -> DataFrame:
    """Daily totals with expected sales."""
    rows = fact_rows if fact_rows is not None else city_day_facts(spark, base)
    return baselines.expected_sales(facts.daily_sales(rows))


def signal_table(spark: SparkSession, base: str, build_version: str = DEFAULT_BUILD_VERSION,
                 details: bool = False, fact_rows: DataFrame | None = None) -> DataFrame:
    """Signals for every city-day; ``fact_rows`` reuses facts the caller already holds."""
    return signals.build_signals(goals(spark, base, fact_rows),
                                 read_table(spark, base, "holiday_ranges"),
                                 build_version, details=details)


# ---- facts -------------------------------------------------------------------------------

def sales_facts(spark, base):
    return facts.sales_facts(city_day_facts(spark, base))


def inventory_facts(spark, base):
    return facts.inventory_facts(city_day_facts(spark, base))


def pricing_facts(spark, base):
    return facts.pricing_facts(city_day_facts(spark, base))


def promotion_facts(spark, base):
    return facts.promotion_facts(city_day_facts(spark, base))


def weather_facts(spark, base):
    return facts.weather_facts(city_day_facts(spark, base))


def calendar_facts(spark, base):
    return calendar.calendar_facts(city_day_facts(spark, base),
                                   read_table(spark, base, "holiday_ranges"))


def expand_hours(spark, base):
    return facts.expand_hours(city_day_facts(spark, base))


def tag_holidays(spark, base):
    from citypulse.sources.panel import strict_date
    dates = (read_panel(spark, table_path(base, "store_panel"))
             .select(strict_date(F.col("dt")).alias("dt")).filter(F.col("dt").isNotNull()))
    return calendar.tag_holidays(dates, read_table(spark, base, "holiday_ranges"))


def normalize_missing(spark, base):
    from citypulse.sources.panel import normalize_missing as nm
    return nm(read_panel(spark, table_path(base, "store_panel"))).select(
        "store_id", "product_id", "dt", F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        "discount", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level", "hours_sale")


# ---- baselines ---------------------------------------------------------------------------

def expected_sales(spark, base):
    return goals(spark, base).select("city_id", "dt", "expected_sales", "goal_method",
                                     "recent_7d_avg_sales", "same_weekday_4w_avg_sales")


def recent_baseline(spark, base, window: int = 7):
    return baselines.recent_baseline(facts.daily_sales(city_day_facts(spark, base)), window)


def same_weekday_baseline(spark, base, weeks: int = 4):
    return baselines.same_weekday_baseline(facts.daily_sales(city_day_facts(spark, base)), weeks)


def period_changes(spark, base):
    return baselines.period_changes(facts.daily_sales(city_day_facts(spark, base)))


def sales_context(spark, base, history_days: int = 14):
    return baselines.sales_context(facts.sales_facts(city_day_facts(spark, base)), history_days)


# ---- signals -----------------------------------------------------------------------------

def build_signals(spark, base, build_version: str = DEFAULT_BUILD_VERSION):
    """Compute all signals, replace the stored signals table with them and return its rows."""
    return write_signals(spark, signal_table(spark, base, build_version), job_folder(spark, "signals"))


def write_signals(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Replace the signals table at ``root`` as a whole; refuses to replace it with no rows."""
    version = tables.replace_table(spark, root, rows, allow_empty=False)
    return spark.read.parquet(version)


def triggered_days_by_priority(spark, base):
    return signals.triggered_days_by_priority(signal_table(spark, base))


def materiality_check(spark, base):
    return signals.materiality_check(signal_table(spark, base))


def signal_evidence(spark, base):
    return signals.signal_evidence(signal_table(spark, base), read_table(spark, base, "scenarios"))


def forecast_signals(spark, base):
    fc = signals.current_forecast(read_table(spark, base, "forecast_feed"))
    return signals.forecast_signals(facts.daily_sales(city_day_facts(spark, base)), fc)


def city_timeline(spark, base):
    return signals.city_timeline(signal_table(spark, base))


def restated_signals(spark, base):
    """Sales and label of each city-day as first known, beside the current ones."""
    panel = read_panel(spark, table_path(base, "store_panel"))
    return restatements.restated_signals(materialize(restatements.sales_by_validity(scoped_rows(panel))))


# ---- context lookups ---------------------------------------------------------------------

def inventory_context(spark, base):
    from citypulse.operators import context
    return context.inventory_context(city_day_facts(spark, base))


def pricing_context(spark, base):
    from citypulse.operators import context
    return context.pricing_context(city_day_facts(spark, base))


def stockout_impact(spark, base):
    """Stockouts of each city-day, weighted by how fast the missing products sell."""
    return stockouts.stockout_impact(load_current_panel(spark, base))


def promotions_context(spark, base):
    from citypulse.operators import context
    return context.promotions_context(city_day_facts(spark, base))


def calendar_weather_context(spark, base):
    from citypulse.operators import context
    # Only these columns are stored, so the hourly arrays of the panel are neither read nor sorted.
    rows = materialize(city_day_facts(spark, base).select(*facts.KEY, "holiday_flag", *facts.WEATHER_FACT_COLUMNS))
    cal = calendar.calendar_facts(rows, read_table(spark, base, "holiday_ranges"))
    return context.calendar_weather_context(cal, rows)


def triggered_days(spark, base):
    from citypulse.operators import context
    return context.triggered_days(signal_table(spark, base))


def grade_signals(spark, base):
    """Signals with baseline quality, a reason text, weekday, holiday name and first hints."""
    return signal_table(spark, base, details=True)
