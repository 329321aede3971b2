"""Holiday tagging and calendar facts.

Holiday periods come as a table of inclusive date ranges. Each range is expanded to its
days with ``sequence`` (a range join turned into an equi-join on the date); the expansion is
bounded by the number of calendar days the ranges cover, not by the panel's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weekday_name(dt: Column) -> Column:
    """Lower-case English weekday name (monday ... sunday)."""
    return F.lower(F.date_format(dt, "EEEE"))


def is_weekend(dt: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(dt) >= 5


def holiday_days(holidays: DataFrame) -> DataFrame:
    """One row per date covered by any range: the name and id of its smallest-id range.

    Names are trimmed and lower-cased. Ranges whose start lies after their end cover no day.
    """
    days = (holidays.filter(F.col("start_date") <= F.col("end_date"))
            .select(F.explode(F.sequence("start_date", "end_date")).alias("dt"),
                    F.col("holiday_id"),
                    F.lower(F.trim(F.col("holiday_name"))).alias("holiday_name")))
    return (days.groupBy("dt")
            .agg(F.min(F.struct("holiday_id", "holiday_name")).alias("__h"))
            .select("dt", F.col("__h.holiday_name").alias("holiday_name"),
                    F.col("__h.holiday_id").alias("holiday_id")))


def tag_dates(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Name each ``dt`` by holiday range, else ``weekend`` or ``normal_weekday``.

    ``dates`` needs a ``dt`` column; other columns are kept. Adds ``holiday_name``,
    ``holiday_id`` (null outside ranges) and ``in_holiday_range``.
    """
    days = holiday_days(holidays)
    tagged = dates.join(days, "dt", "left")
    fallback = F.when(is_weekend(F.col("dt")), F.lit("weekend")).otherwise(F.lit("normal_weekday"))
    return (tagged
            .withColumn("in_holiday_range", F.col("holiday_id").isNotNull())
            .withColumn("holiday_name", F.coalesce(F.col("holiday_name"), fallback)))


def tag_holidays(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Distinct dates with their inferred holiday name and the chosen range id."""
    return tag_dates(dates.select("dt").distinct(), holidays).select("dt", "holiday_name", "holiday_id")


def calendar_facts(facts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per city-day: holiday flag, weekday name, weekend flag and inferred holiday name."""
    return (tag_dates(facts.select("city_id", "dt", "holiday_flag"), holidays)
            .select("city_id", "dt", "holiday_flag",
                    weekday_name(F.col("dt")).alias("weekday"),
                    is_weekend(F.col("dt")).alias("is_weekend"),
                    F.col("holiday_name").alias("holiday_name_inferred")))
