"""City x day fact tables from current panel rows, all computed in one aggregation.

The six domains (sales, inventory, pricing, promotions, calendar, weather) share one scan
and one ``groupBy(city_id, dt)``: Spark aggregates partially on the map side, so only one
small row per city-day and task crosses the shuffle. The 24 hourly values are summed as 24
separate expressions rather than by exploding raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.numeric import nan_to_null
from citypulse.sources.panel import HOURS, WEATHER_COLUMNS, hourly_ok

KEY = ["city_id", "dt"]

SALES_COLUMNS = ["total_sales", "store_count", "product_count", "active_product_count",
                 "avg_sales_per_product", "hourly_sales"]
INVENTORY_COLUMNS = ["avg_stockout_hours", "stockout_product_count", "stockout_product_rate",
                     "severe_stockout_product_count", "severe_stockout_product_rate",
                     "full_stockout_product_count", "full_stockout_product_rate",
                     "hourly_stockout_rate"]
PRICING_COLUMNS = ["avg_discount", "min_discount", "discounted_product_count",
                   "discounted_product_rate", "deep_discounted_product_count",
                   "deep_discounted_product_rate"]
PROMOTION_COLUMNS = ["activity_product_count", "activity_product_rate", "activity_sales",
                     "activity_sales_share"]
WEATHER_FACT_COLUMNS = list(WEATHER_COLUMNS)

# Thresholds on out-of-stock hours within 06:00-21:59 (0 to 16) and on the price multiplier.
SEVERE_STOCKOUT_HOURS = 8
FULL_STOCKOUT_HOURS = 16
DISCOUNTED_BELOW = 0.999
DEEP_DISCOUNT_BELOW = 0.5


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def city_day_facts(current: DataFrame, scoped: DataFrame | None = None) -> DataFrame:
    """All six fact domains per (city_id, dt) from current panel rows, in one pass.

    Rates divide by all rows of the city-day, so a null value counts as not meeting a
    threshold. Hourly sales add only rows whose array has 24 elements (a NaN hour adds
    nothing); hourly stockout rates average only such rows and are null when there are none.

    Every aggregate except the store count is decomposable, so it is reduced per task to one
    row per city-day before the shuffle. The distinct store count is taken separately over
    the narrow (city_id, dt, store_id) projection and joined back by key: folding it into
    the same aggregation would make Spark carry every aggregate buffer through an extra
    shuffle keyed by (city_id, dt, store_id). De-duplication never removes a (city, day,
    store) combination (a store id belongs to one store), so when the ``scoped`` rows from
    before de-duplication are given, the store count is read from them and needs no
    de-duplicated input; partial aggregation then shrinks it before its shuffle.
    """
    sales_ok = hourly_ok(F.col("hours_sale"))
    stock_ok = hourly_ok(F.col("hours_stock_status"))
    n = F.count(F.lit(1))
    aggs = [
        F.sum("sale_amount").alias("total_sales"),
        n.alias("product_count"),
        _count_if(F.col("sale_amount") > 0).alias("active_product_count"),
        F.avg("stock_hour6_22_cnt").alias("avg_stockout_hours"),
        _count_if(F.col("stock_hour6_22_cnt") > 0).alias("stockout_product_count"),
        _count_if(F.col("stock_hour6_22_cnt") >= SEVERE_STOCKOUT_HOURS)
        .alias("severe_stockout_product_count"),
        _count_if(F.col("stock_hour6_22_cnt") == FULL_STOCKOUT_HOURS)
        .alias("full_stockout_product_count"),
        F.avg("discount").alias("avg_discount"),
        F.min("discount").alias("min_discount"),
        _count_if(F.col("discount") < DISCOUNTED_BELOW).alias("discounted_product_count"),
        _count_if(F.col("discount") < DEEP_DISCOUNT_BELOW).alias("deep_discounted_product_count"),
        F.sum("activity_flag").cast("long").alias("activity_product_count"),
        F.avg("activity_flag").alias("activity_product_rate"),
        F.coalesce(F.sum(F.when(F.col("activity_flag") == 1, F.col("sale_amount"))),
                   F.lit(0.0)).alias("activity_sales"),
        (F.max("holiday_flag") == 1).alias("holiday_flag"),
    ]
    aggs += [F.avg(c).alias(c) for c in WEATHER_COLUMNS]
    aggs += [F.coalesce(F.sum(F.when(sales_ok, nan_to_null(F.col("hours_sale")[h]))), F.lit(0.0))
             .alias(f"__hs{h:02d}") for h in range(HOURS)]
    aggs += [F.avg(F.when(stock_ok, F.col("hours_stock_status")[h].cast("double")))
             .alias(f"__hr{h:02d}") for h in range(HOURS)]
    stores = ((scoped if scoped is not None else current).select(*KEY, "store_id").distinct()
              .groupBy(*KEY).agg(F.count(F.lit(1)).alias("store_count")))
    # a left join on the grouped keys: Spark drops it where store_count is not used
    facts = current.groupBy(*KEY).agg(*aggs).join(stores, KEY, "left")
    rows = F.col("product_count")
    return facts.select(
        *KEY,
        "total_sales", "store_count", "product_count", "active_product_count",
        (F.col("total_sales") / rows).alias("avg_sales_per_product"),
        F.array(*[F.col(f"__hs{h:02d}") for h in range(HOURS)]).alias("hourly_sales"),
        "avg_stockout_hours",
        "stockout_product_count", (F.col("stockout_product_count") / rows).alias("stockout_product_rate"),
        "severe_stockout_product_count",
        (F.col("severe_stockout_product_count") / rows).alias("severe_stockout_product_rate"),
        "full_stockout_product_count",
        (F.col("full_stockout_product_count") / rows).alias("full_stockout_product_rate"),
        F.array(*[F.col(f"__hr{h:02d}") for h in range(HOURS)]).alias("hourly_stockout_rate"),
        "avg_discount", "min_discount",
        "discounted_product_count", (F.col("discounted_product_count") / rows).alias("discounted_product_rate"),
        "deep_discounted_product_count",
        (F.col("deep_discounted_product_count") / rows).alias("deep_discounted_product_rate"),
        "activity_product_count", "activity_product_rate", "activity_sales",
        F.when(F.col("total_sales") != 0, F.col("activity_sales") / F.col("total_sales"))
        .otherwise(F.lit(0.0)).alias("activity_sales_share"),
        "holiday_flag",
        *WEATHER_COLUMNS,
    )


def daily_sales(facts: DataFrame) -> DataFrame:
    """The (city_id, dt, total_sales) series every baseline works on."""
    return facts.select("city_id", "dt", "total_sales")


def sales_facts(facts: DataFrame) -> DataFrame:
    return facts.select(*KEY, *SALES_COLUMNS)


def inventory_facts(facts: DataFrame) -> DataFrame:
    return facts.select(*KEY, *INVENTORY_COLUMNS)


def pricing_facts(facts: DataFrame) -> DataFrame:
    return facts.select(*KEY, *PRICING_COLUMNS)


def promotion_facts(facts: DataFrame) -> DataFrame:
    return facts.select(*KEY, *PROMOTION_COLUMNS)


def weather_facts(facts: DataFrame) -> DataFrame:
    return facts.select(*KEY, *WEATHER_FACT_COLUMNS)


def expand_hours(facts: DataFrame) -> DataFrame:
    """Spread the hourly sales and stockout arrays into 48 named double columns."""
    return facts.select(
        *KEY,
        *[F.col("hourly_sales")[h].alias(f"hour_{h:02d}_sales") for h in range(HOURS)],
        *[F.col("hourly_stockout_rate")[h].alias(f"hour_{h:02d}_stockout_rate")
          for h in range(HOURS)],
    )
