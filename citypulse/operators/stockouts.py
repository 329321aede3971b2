"""What stockouts cost, by how fast the missing products normally sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.facts import FULL_STOCKOUT_HOURS


def stockout_impact(current: DataFrame) -> DataFrame:
    """Stockouts per city-day, plainly averaged and weighted by the speed of the products they hit.

    A product's velocity in a store is its mean sales on earlier days without a stockout. Rows without such a
    day are not rated and enter no figure, so a later day never changes an earlier one.
    """
    earlier = Window.partitionBy("store_id", "product_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    velocity = F.avg(F.when(F.col("stock_hour6_22_cnt") == 0, F.col("sale_amount"))).over(earlier)
    rated = current.select("city_id", "dt", velocity.alias("velocity"), F.when(
        velocity.isNotNull(), F.col("stock_hour6_22_cnt") / FULL_STOCKOUT_HOURS).alias("share"))
    speed = F.sum("velocity")
    at_risk = F.coalesce(F.sum(F.col("velocity") * F.col("share")), F.lit(0.0))
    return rated.groupBy("city_id", "dt").agg(
        F.count("velocity").alias("rated_rows"), F.avg("share").alias("stockout_share"),
        F.when(speed > 0, at_risk / speed).alias("weighted_stockout_share"), at_risk.alias("sales_at_risk"))
