"""History-based baselines over each city's daily series.

Frames count rows, not calendar days, and never include the current row, so a later day
can never change an earlier row's baseline. ``W`` orders a city's rows by date; ``WD`` does
the same within one weekday. A city's series is bounded by its number of days, so these
windows stay small however large the raw panel grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.numeric import pct_change

SAME_WEEKDAY_ROWS = 4
RECENT_ROWS = 7
MIN_HISTORY = 3


def city_window():
    return Window.partitionBy("city_id").orderBy("dt")


def weekday_window():
    return Window.partitionBy("city_id", F.weekday("dt")).orderBy("dt")


def _check_range(name: str, value: int, low: int, high: int) -> None:
    if not low <= value <= high:
        raise ValueError(f"{name} must lie in {low}..{high}, got {value}")


def expected_sales(daily: DataFrame, same_weekday_rows: int = SAME_WEEKDAY_ROWS,
                   recent_rows: int = RECENT_ROWS, min_history: int = MIN_HISTORY) -> DataFrame:
    """Expected sales per city-day and the method that gave it.

    The mean of the last 4 same-weekday rows when at least 3 exist (``same_weekday_4w``),
    else the mean of the last 7 rows when at least 3 exist (``recent_7d``), else null
    (``insufficient_history``). Keeps the input columns.
    """
    recent = city_window().rowsBetween(-recent_rows, -1)
    same = weekday_window().rowsBetween(-same_weekday_rows, -1)
    out = (daily
           .withColumn("__rn", F.count("total_sales").over(recent))
           .withColumn("__ra", F.avg("total_sales").over(recent))
           .withColumn("__sn", F.count("total_sales").over(same))
           .withColumn("__sa", F.avg("total_sales").over(same)))
    recent_avg = F.when(F.col("__rn") >= min_history, F.col("__ra"))
    same_avg = F.when(F.col("__sn") >= min_history, F.col("__sa"))
    return (out
            .withColumn("recent_7d_avg_sales", recent_avg)
            .withColumn("same_weekday_4w_avg_sales", same_avg)
            .withColumn("expected_sales", F.coalesce(F.col("same_weekday_4w_avg_sales"),
                                                     F.col("recent_7d_avg_sales")))
            .withColumn("goal_method",
                        F.when(F.col("same_weekday_4w_avg_sales").isNotNull(), "same_weekday_4w")
                        .when(F.col("recent_7d_avg_sales").isNotNull(), "recent_7d")
                        .otherwise("insufficient_history"))
            .drop("__rn", "__ra", "__sn", "__sa"))


def recent_baseline(daily: DataFrame, window: int = 7) -> DataFrame:
    """Percent change against the mean of up to ``window`` earlier rows (3 to 28)."""
    _check_range("window", window, 3, 28)
    frame = city_window().rowsBetween(-window, -1)
    return (daily
            .withColumn("baseline", F.avg("total_sales").over(frame))
            .withColumn("history_rows", F.count("total_sales").over(frame).cast("int"))
            .withColumn("pct_change", pct_change(F.col("total_sales"), F.col("baseline")))
            .select("city_id", "dt", "total_sales", "baseline", "pct_change", "history_rows"))


def same_weekday_baseline(daily: DataFrame, weeks: int = 4) -> DataFrame:
    """Percent change against up to ``weeks`` earlier same-weekday rows (2 to 8)."""
    _check_range("weeks", weeks, 2, 8)
    frame = weekday_window().rowsBetween(-weeks, -1)
    return (daily
            .withColumn("baseline", F.avg("total_sales").over(frame))
            .withColumn("history_rows", F.count("total_sales").over(frame).cast("int"))
            .withColumn("pct_change", pct_change(F.col("total_sales"), F.col("baseline")))
            .select("city_id", "dt", "total_sales", "baseline", "pct_change", "history_rows"))


def period_changes(daily: DataFrame) -> DataFrame:
    """Percent change against the previous row, the 7-row mean and the 4-row same-weekday mean."""
    prev = F.lag("total_sales").over(city_window())
    recent = F.avg("total_sales").over(city_window().rowsBetween(-7, -1))
    same = F.avg("total_sales").over(weekday_window().rowsBetween(-4, -1))
    total = F.col("total_sales")
    return (daily.select("city_id", "dt", "total_sales",
                         prev.alias("__p"), recent.alias("__r"), same.alias("__s"))
            .select("city_id", "dt", "total_sales",
                    pct_change(total, F.col("__p")).alias("pct_vs_prev"),
                    pct_change(total, F.col("__r")).alias("pct_vs_7row"),
                    pct_change(total, F.col("__s")).alias("pct_vs_same_weekday")))


def sales_context(sales: DataFrame, history_days: int = 14) -> DataFrame:
    """Each city-day's sales facts and its ordered history: up to ``history_days`` earlier
    rows plus the day itself, oldest first. Each list is bounded by ``history_days + 1``."""
    if history_days < 0:
        raise ValueError("history_days must not be negative")
    frame = city_window().rowsBetween(-history_days, 0)
    return sales.select(
        "city_id", "dt", "total_sales", "store_count",
        F.collect_list(F.struct("dt", "total_sales")).over(frame).alias("history"))
