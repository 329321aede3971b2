"""City and fleet profiles over the daily facts and signals.

Every function here aggregates city-day rows, which number cities x days however large the
raw panel is. Statistics that need a whole series per group (exact quantiles, medians) are
taken per city, so a group never exceeds the number of days in the panel. Fleet-wide
figures are first reduced per weekday or per city and only then combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.calendar import weekday_name
from citypulse.operators.signals import TRIGGERED

# The five candidate drivers of a sales movement, in the order they are reported.
DRIVERS = ("stockout_product_rate", "avg_discount", "activity_product_rate", "precpt",
           "avg_temperature")
MIN_CORRELATION_DAYS = 7
# Store-count tiers of a city-day: above HIGH is tier_1, LOW..HIGH tier_2, below LOW tier_3.
DENSITY_HIGH = 100
DENSITY_LOW = 20


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a global aggregate) to every row of ``df``.

    The single row is computed once and its values enter the plan as typed literals, so
    ``df`` is neither shuffled nor joined. An empty ``one_row`` gives nulls.
    """
    row = one_row.first()
    cols = [F.lit(row[f.name] if row is not None else None).cast(f.dataType).alias(f.name)
            for f in one_row.schema.fields]
    return df.select("*", *cols)


def fleet_summary(daily: DataFrame) -> DataFrame:
    """One row: cities, days, first and last date and mean daily city sales."""
    return daily.agg(
        F.countDistinct("city_id").alias("city_count"),
        F.countDistinct("dt").alias("day_count"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.avg("total_sales").alias("mean_daily_sales"))


def weekday_pattern(daily: DataFrame) -> DataFrame:
    """Mean daily city sales per weekday name, and for the weekend and weekday groups.

    City-days are first reduced to seven (sum, count) rows, so the two extra groups cost
    nothing more than the per-weekday pass.
    """
    per_day = (daily.groupBy(F.weekday("dt").alias("wd"))
               .agg(F.sum("total_sales").alias("s"), F.count("total_sales").alias("n"),
                    F.min("dt").alias("any_dt")))
    named = per_day.select(weekday_name(F.col("any_dt")).alias("group"), "s", "n")
    split = (per_day.groupBy(F.when(F.col("wd") >= 5, "weekend").otherwise("weekday").alias("group"))
             .agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    return (named.unionByName(split)
            .select("group", (F.col("s") / F.col("n")).alias("mean_sales"),
                    F.col("n").cast("long").alias("days")))


def holiday_calendar(calendar: DataFrame) -> DataFrame:
    """Distinct dates flagged as holidays by any city, with their inferred name."""
    return (calendar.filter(F.col("holiday_flag"))
            .groupBy("dt").agg(F.min("holiday_name_inferred").alias("holiday_name")))


def city_normals(daily: DataFrame) -> DataFrame:
    """Mean, sample standard deviation, minimum, maximum and day count of daily sales."""
    return daily.groupBy("city_id").agg(
        F.avg("total_sales").alias("mean_sales"),
        F.stddev_samp("total_sales").alias("std_sales"),
        F.min("total_sales").alias("min_sales"),
        F.max("total_sales").alias("max_sales"),
        F.count("total_sales").alias("days"))


def density_tiers(sales: DataFrame, high: int = DENSITY_HIGH, low: int = DENSITY_LOW) -> DataFrame:
    """Mean daily sales by store-count tier of the city-day."""
    tier = (F.when(F.col("store_count") > high, "tier_1")
            .when(F.col("store_count") >= low, "tier_2")
            .otherwise("tier_3"))
    return (sales.groupBy(tier.alias("tier"))
            .agg(F.avg("total_sales").alias("mean_sales"), F.count(F.lit(1)).alias("days")))


def city_quantiles(daily: DataFrame) -> DataFrame:
    """Exact quartiles of daily sales per city and a weekday index against the city mean.

    ``percentile`` interpolates linearly between order statistics; each city holds one
    value per day, so the exact form stays bounded.
    """
    quart = daily.groupBy("city_id").agg(
        F.percentile("total_sales", 0.25).alias("p25"),
        F.percentile("total_sales", 0.5).alias("p50"),
        F.percentile("total_sales", 0.75).alias("p75"),
        F.avg("total_sales").alias("__mean"))
    by_wd = daily.groupBy("city_id", F.weekday("dt").alias("wd")).agg(
        F.avg("total_sales").alias("__wmean"))
    index = (by_wd.join(quart.select("city_id", "__mean"), "city_id")
             .select("city_id", F.struct(
                 F.col("wd").cast("int").alias("key"),
                 F.try_divide(F.col("__wmean"), F.nullif(F.col("__mean"), F.lit(0.0)))
                 .alias("value")).alias("e"))
             .groupBy("city_id")
             .agg(F.map_from_entries(F.array_sort(F.collect_list("e"))).alias("weekday_index")))
    return quart.join(index, "city_id", "left").select("city_id", "p25", "p50", "p75",
                                                       "weekday_index")


def city_overview(signals: DataFrame) -> DataFrame:
    """Mean and population spread of daily sales and the number of triggered days."""
    return signals.groupBy("city_id").agg(
        F.avg("total_sales").alias("mean_sales"),
        F.stddev_pop("total_sales").alias("std_pop_sales"),
        _count_if(F.col("signal_label").isin(*TRIGGERED)).alias("triggered_days"))


def city_rank_by_sales(daily: DataFrame) -> DataFrame:
    """``city_rank``: 1 for the highest mean daily sales, ties by city_id.

    The window runs over one row per city, so its single partition is bounded by the
    number of cities, not by the data.
    """
    means = daily.groupBy("city_id").agg(F.avg("total_sales").alias("__m"))
    w = Window.orderBy(F.col("__m").desc(), F.col("city_id"))
    return means.select("city_id", F.row_number().over(w).alias("city_rank"))


def signal_heatmap(signals: DataFrame) -> DataFrame:
    """The full city x date grid of labels and deviations; a missing cell is neutral.

    Each city gets the days of the signals' date span (bounded by the calendar), kept where
    some city has a signal that day; the day list is broadcast for that semi join.
    """
    span = signals.agg(F.min("dt").alias("__first"), F.max("dt").alias("__last"))
    present = signals.select("dt").distinct()
    ranks = city_rank_by_sales(signals)
    grid = (attach_single_row(ranks, span)
            .select("city_id", "city_rank",
                    F.explode(F.sequence("__first", "__last")).alias("dt"))
            .join(F.broadcast(present), "dt", "left_semi"))
    return (grid.join(signals.select("city_id", "dt", "signal_label", "deviation_pct"),
                      ["city_id", "dt"], "left")
            .select("city_id", "dt", "city_rank",
                    F.coalesce(F.col("signal_label"), F.lit("neutral")).alias("signal_label"),
                    "deviation_pct"))


def trigger_rates(signals: DataFrame) -> DataFrame:
    """Eligible, drop and lift days and the trigger rate per city, plus an overall row."""
    eligible = _count_if(F.col("signal_label") != "insufficient_history")
    drops = _count_if(F.col("signal_label") == "drop")
    lifts = _count_if(F.col("signal_label") == "lift")
    return (signals.rollup("city_id")
            .agg(eligible.alias("eligible_days"), drops.alias("drop_days"),
                 lifts.alias("lift_days"))
            .withColumn("trigger_rate",
                        F.when(F.col("eligible_days") > 0,
                               (F.col("drop_days") + F.col("lift_days")) / F.col("eligible_days"))))


def baseline_stability(changes: DataFrame) -> DataFrame:
    """Mean and sample spread of sales and the sample spread of each period change."""
    return changes.groupBy("city_id").agg(
        F.avg("total_sales").alias("mean_sales"),
        F.stddev_samp("total_sales").alias("std_sales"),
        F.stddev_samp("pct_vs_prev").alias("std_vs_prev"),
        F.stddev_samp("pct_vs_7row").alias("std_vs_7row"),
        F.stddev_samp("pct_vs_same_weekday").alias("std_vs_same_weekday"))


def unpivot_drivers(facts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per city-day and driver: ``driver`` and its ``value``."""
    return facts.select(*keep, *[F.col(d).cast("double").alias(d) for d in DRIVERS]).unpivot(
        keep, list(DRIVERS), "driver", "value")


def driver_correlations(facts: DataFrame, min_days: int = MIN_CORRELATION_DAYS) -> DataFrame:
    """Pearson correlation of mean-normalised daily sales with each driver, per city.

    Cities need ``min_days`` city-days. Pairs with a null on either side are skipped. The
    ``regr_*`` sums give null, not an error, when either side is constant.
    """
    w = Window.partitionBy("city_id")
    base = (facts.withColumn("__days", F.count(F.lit(1)).over(w))
            .withColumn("__mean", F.avg("total_sales").over(w))
            .filter(F.col("__days") >= min_days)
            .withColumn("norm_sales", F.try_divide(F.col("total_sales"),
                                                   F.nullif(F.col("__mean"), F.lit(0.0)))))
    long = unpivot_drivers(base, ["city_id", "dt", "norm_sales"])
    y, x = F.col("norm_sales"), F.col("value")
    agg = long.groupBy("city_id", "driver").agg(
        F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"), F.regr_count(y, x).alias("pairs"))
    corr = F.when((F.col("pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                  F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return agg.select("city_id", "driver", corr.alias("correlation"),
                      F.col("pairs").cast("long").alias("pairs"))


def _segment_raw() -> dict[str, Column]:
    """Raw per-city features, named by the standardised column they become."""
    return {
        "z_mean_sales": F.avg("total_sales"),
        "z_std_sales": F.stddev_samp("total_sales"),
        "z_stockout_rate": F.avg("stockout_product_rate"),
        "z_discounted_rate": F.avg("discounted_product_rate"),
        "z_activity_rate": F.avg("activity_product_rate"),
    }


def segment_features(facts: DataFrame) -> DataFrame:
    """Per city, five features standardised across cities (population spread; 0 if none)."""
    features = _segment_raw()
    raw = facts.groupBy("city_id").agg(*[e.alias(n) for n, e in features.items()])
    stats = raw.agg(*[F.avg(n).alias(f"__m_{n}") for n in features],
                    *[F.stddev_pop(n).alias(f"__s_{n}") for n in features])
    joined = attach_single_row(raw, stats)
    cols = []
    for n in features:
        spread = F.col(f"__s_{n}")
        cols.append(F.when(spread.isNull() | (spread == 0), F.lit(0.0))
                    .otherwise((F.col(n) - F.col(f"__m_{n}")) / spread).alias(n))
    return joined.select("city_id", *cols)


def store_day_sales(current: DataFrame) -> DataFrame:
    return (current.groupBy("city_id", "store_id", "dt")
            .agg(F.sum("sale_amount").alias("store_sales")))


def approx_store_sales_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of store-day sales per city.

    ``percentile_approx`` keeps a mergeable sketch per task, so a city holding a third of all
    rows is summarised in parallel and only the sketches meet. Its rank error is at most
    1 / ``accuracy`` of the count.
    """
    q = F.percentile_approx("store_sales", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (store_day_sales(current).groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("store_days"), q.alias("__q"))
            .select("city_id", "store_days", *[F.col("__q")[i].alias(n) for i, n in
                                               enumerate(["p25", "p50", "p75", "p95"])]))
