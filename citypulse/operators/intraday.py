"""Hourly patterns inside a city-day: profiles, shifts against recent days, robust scores.

The hourly sums and stockout rates arrive as 24-element arrays on each city-day fact row.
Where a statistic runs along a city's days, the 24 hours are computed as 24 expressions
over one window partitioned by city, so one shuffle serves all hours and no raw row is
exploded. Rows are exploded to hours only for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.numeric import round_half_up
from citypulse.operators.baselines import city_window
from citypulse.sources.panel import HOURS

SHIFT_LOOKBACK = 7
SHIFT_TOP_HOURS = 4


def array_total(arr: Column) -> Column:
    """Sum of an array's elements, nulls skipped."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def intraday_profile(facts: DataFrame) -> DataFrame:
    """24 rows per city-day: hourly sales, percent share of the day and stockout rate.

    ``share_pct`` is rounded half up to 2 places and is 0 unless the day's hourly total is
    positive. Only city-days with both hourly arrays are listed.
    """
    total = array_total(F.col("hourly_sales"))
    rows = (facts.filter(F.col("hourly_sales").isNotNull()
                         & F.col("hourly_stockout_rate").isNotNull())
            .select("city_id", "dt", total.alias("__total"),
                    F.posexplode(F.arrays_zip(F.col("hourly_sales").alias("sales"),
                                              F.col("hourly_stockout_rate").alias("rate")))
                    .alias("hour", "__z")))
    share = F.when(F.col("__total") > 0,
                   round_half_up(F.col("__z.sales") / F.col("__total") * F.lit(100.0), 2)
                   ).otherwise(F.lit(0.0))
    return rows.select("city_id", "dt", F.col("hour").cast("int").alias("hour"),
                       F.col("__z.sales").alias("sales"), share.alias("share_pct"),
                       F.col("__z.rate").alias("stockout_rate"))


def daily_shares(hourly: Column, total: Column) -> Column:
    """Each hour's percentage of the day's total sales; all zeros unless the total is positive.

    The hours of a day can add up to less than its total, since some rows lack hourly values.
    """
    return F.when(total > 0, F.transform(hourly, lambda x: F.coalesce(x, F.lit(0.0)) / total * F.lit(100.0))) \
        .otherwise(F.array_repeat(F.lit(0.0), HOURS))


def largest_moves(shares: Column, baseline: Column, top: int = SHIFT_TOP_HOURS) -> Column:
    """The ``top`` hours whose share differs most from its baseline, as an array in that order.

    All values are rounded half up to 2 places before ranking; ties go to the earlier hour.
    """
    moves = F.transform(shares, lambda share, h: F.struct(
        h.cast("int").alias("hour"), round_half_up(share, 2).alias("share_pct"),
        round_half_up(F.get(baseline, h), 2).alias("baseline_pct"),
        round_half_up(share - F.get(baseline, h), 2).alias("delta_pct")))
    ranked = F.array_sort(moves, lambda a, b: F.when(
        F.abs(a["delta_pct"]) > F.abs(b["delta_pct"]), -1)
        .when(F.abs(a["delta_pct"]) < F.abs(b["delta_pct"]), 1)
        .otherwise(a["hour"] - b["hour"]))
    return F.slice(ranked, 1, top)


def intraday_shift(facts: DataFrame, lookback: int = SHIFT_LOOKBACK,
                   top: int = SHIFT_TOP_HOURS) -> DataFrame:
    """The ``top`` hours whose share moved most against their mean share on earlier days.

    Baseline of hour h: mean daily share of h over up to ``lookback`` earlier rows of the
    city (0 without history). Share, baseline and their difference are each rounded half up to 2
    places; hours rank by the rounded difference, and ties go to the earlier hour.
    """
    if not 3 <= lookback <= 21:
        raise ValueError(f"lookback must lie in 3..21, got {lookback}")
    frame = city_window().rowsBetween(-lookback, -1)
    shares = facts.select("city_id", "dt", daily_shares(F.col("hourly_sales"), F.col("total_sales")).alias("sh"))
    base = shares.select(
        "city_id", "dt", "sh",
        F.array(*[F.coalesce(F.avg(F.col("sh")[h]).over(frame), F.lit(0.0))
                  for h in range(HOURS)]).alias("bl"))
    return (base.select("city_id", "dt", F.posexplode(largest_moves(F.col("sh"), F.col("bl"), top)).alias("pos", "m"))
            .select("city_id", "dt", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("m.hour").alias("hour"), F.col("m.share_pct").alias("share_pct"),
                    F.col("m.baseline_pct").alias("baseline_pct"),
                    F.col("m.delta_pct").alias("delta_pct")))


def intraday_zscores(facts: DataFrame) -> DataFrame:
    """Each city-day-hour's share against the city's median share for that hour.

    share = hour over the day's total (the total taken as 1 if not positive). The median and
    population spread per city and hour use all of the city's days, future ones included.
    zscore is 0 when the spread is 0.
    """
    total = array_total(F.col("hourly_sales"))
    denom = F.when(total > 0, total).otherwise(F.lit(1.0))
    rows = facts.select(
        "city_id", "dt",
        F.posexplode(F.arrays_zip(
            F.transform(F.col("hourly_sales"), lambda x: x / denom).alias("share"),
            F.col("hourly_stockout_rate").alias("rate"))).alias("hour", "__z"))
    w = Window.partitionBy("city_id", "hour")
    scored = rows.select("city_id", "dt", F.col("hour").cast("int").alias("hour"),
                         F.col("__z.share").alias("share"),
                         F.col("__z.rate").alias("stockout_rate"),
                         F.median(F.col("__z.share")).over(w).alias("__med"),
                         F.stddev_pop(F.col("__z.share")).over(w).alias("__sd"))
    z = F.when(F.col("__sd") == 0, F.lit(0.0)).otherwise(
        (F.col("share") - F.col("__med")) / F.col("__sd"))
    return scored.select("city_id", "dt", "hour", "share", z.alias("zscore"), "stockout_rate")


RESIDUAL_Z_CUT = 3.5
RESIDUAL_WARMUP = 7
# Scale that makes the MAD consistent with a normal standard deviation (Iglewicz and Hoaglin).
MAD_SCALE = 0.6745


def residual_signals(daily: DataFrame, z_cut: float = RESIDUAL_Z_CUT,
                     warmup: int = RESIDUAL_WARMUP) -> DataFrame:
    """Outlier days after removing trend and weekly pattern, by a robust z-score.

    trend: centred mean of up to 7 rows; weekly: mean detrended value of the city's
    same-weekday rows; residual = detrended - weekly. robust_z = 0.6745 * (residual -
    median) / MAD over all the city's residuals. The first ``warmup`` rows of each city are
    left out of the result. This looks at future rows, so it is a batch-only measure.
    """
    by_city = Window.partitionBy("city_id")
    trend = F.avg("total_sales").over(city_window().rowsBetween(-3, 3))
    step1 = daily.select("city_id", "dt", (F.col("total_sales") - trend).alias("detrended"),
                         F.row_number().over(city_window()).alias("__pos"))
    weekly = F.avg("detrended").over(Window.partitionBy("city_id", F.weekday("dt")))
    step2 = step1.withColumn("residual", F.col("detrended") - weekly)
    step3 = step2.withColumn("__med", F.median("residual").over(by_city))
    step4 = step3.withColumn("__mad", F.median(F.abs(F.col("residual") - F.col("__med")))
                             .over(by_city))
    robust = F.when(F.col("__mad") != 0,
                    F.lit(MAD_SCALE) * (F.col("residual") - F.col("__med")) / F.col("__mad"))
    return (step4.filter(F.col("__pos") > warmup)
            .select("city_id", "dt", "residual", robust.alias("robust_z"))
            .withColumn("is_outlier", F.coalesce(F.abs(F.col("robust_z")) > z_cut, F.lit(False))))
