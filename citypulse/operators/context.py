"""Per city-day context records: the views an investigation reads for one domain.

Each is a projection of the city-day facts (or the signals), computed for every city-day
at once; looking up one city and date is a filter on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.signals import TRIGGERED

PROMOTION_CAVEAT = ("activity_flag marks rows on promotion; its exact business meaning is not "
                    "documented, so read it as an indicator, not a campaign record")


def inventory_context(facts: DataFrame) -> DataFrame:
    """Stockout hours, counts and rates, and the 24 hourly stockout rates; null counts are 0."""
    counts = ["stockout_product_count", "severe_stockout_product_count",
              "full_stockout_product_count"]
    return facts.select(
        "city_id", "dt", "avg_stockout_hours",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "stockout_product_rate", "severe_stockout_product_rate", "full_stockout_product_rate",
        "hourly_stockout_rate")


def pricing_context(facts: DataFrame) -> DataFrame:
    """Discount depth (1 minus the mean price multiplier) and coverage of discounted rows."""
    return facts.select(
        "city_id", "dt", "avg_discount", "min_discount",
        (F.lit(1.0) - F.col("avg_discount")).alias("discount_depth"),
        F.coalesce("discounted_product_count", F.lit(0)).cast("long").alias("discounted_product_count"),
        "discounted_product_rate",
        F.coalesce("deep_discounted_product_count", F.lit(0)).cast("long")
        .alias("deep_discounted_product_count"),
        "deep_discounted_product_rate")


def promotions_context(facts: DataFrame) -> DataFrame:
    """Promotion rows, rate, sales and share of the day, with a caveat on the flag."""
    return facts.select("city_id", "dt", "activity_product_count", "activity_product_rate",
                        "activity_sales", "activity_sales_share",
                        F.lit(PROMOTION_CAVEAT).alias("caveat"))


def calendar_weather_context(calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """Calendar and weather side by side; a city-day needs both rows."""
    weather = facts.select("city_id", "dt", "precpt", "avg_temperature", "avg_humidity",
                           "avg_wind_level")
    return calendar.join(weather, ["city_id", "dt"], "inner")


def triggered_days(signals: DataFrame) -> DataFrame:
    """Each city's drop and lift days, oldest first, numbered within the city."""
    w = Window.partitionBy("city_id").orderBy("dt")
    return (signals.filter(F.col("signal_label").isin(*TRIGGERED))
            .select("city_id", "dt", F.row_number().over(w).alias("position"), "signal_label",
                    "deviation_pct"))
