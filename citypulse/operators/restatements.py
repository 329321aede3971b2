"""How late and corrected panel rows change a city-day's sales and label after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.numeric import nan_to_null, pct_change
from citypulse.operators.baselines import RECENT_ROWS, SAME_WEEKDAY_ROWS, expected_sales
from citypulse.operators.signals import label

# Days after a city-day at whose end its first sales and label are read.
GRACE_DAYS = 1


def sales_by_validity(scoped: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Sales of each city-day by the days on which their rows held: (city_id, dt, since, until, sales).

    A row holds from the date it landed until a later version of the same store, product and date lands;
    ``until`` is null for current rows and ``since`` for rows without a landing time. Landings within the
    grace days count as one, since nobody asks for an earlier state. What a city-day was worth on some date is
    the sum over the rows that held then, so the panel is read once, however many dates are asked for.
    """
    landed = F.greatest(F.to_date("ingested_at"), F.date_add("dt", grace_days))
    since = F.when(F.col("ingested_at").isNotNull(), landed)
    versions = (scoped.groupBy("store_id", "product_id", "dt", since.alias("since"))
                .agg(F.max(F.struct("ingested_at", "city_id", nan_to_null(F.col("sale_amount")).alias("sales"))).alias("last")))
    item = Window.partitionBy("store_id", "product_id", "dt").orderBy("since")
    return (versions.withColumn("until", F.lead("since").over(item))
            .groupBy("last.city_id", "dt", "since", "until").agg(F.sum("last.sales").alias("sales")))


def _labelled(daily: DataFrame) -> DataFrame:
    goals = expected_sales(daily)
    deviation = pct_change(F.col("total_sales"), F.col("expected_sales"))
    return goals.select("city_id", "dt", "total_sales", label(F.col("expected_sales"), deviation).alias("signal_label"))


def restated_signals(validity: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Each city-day's sales and label as first known, beside the current ones.

    ``validity`` is what `sales_by_validity` gives. The first label compares with the earlier days as they
    stood at that same moment. Both first values are null if no row had landed by then.
    """
    days = validity.where("until IS NULL").groupBy("city_id", "dt").agg(
        F.sum("sales").alias("total_sales"), F.max(F.col("since") == F.date_add("dt", grace_days)).alias("in_time"))
    now = _labelled(days)
    # Days that landed in time stand at every later moment, so a baseline never reaches beyond the last few of them.
    held = "CASE WHEN in_time THEN dt END"
    reach = F.least(*(F.coalesce(F.expr(f"lag({held}, {rows}) IGNORE NULLS OVER (PARTITION BY {part} ORDER BY dt)"),
                                 F.min("dt").over(Window.partitionBy("city_id")))
                      for rows, part in ((RECENT_ROWS, "city_id"), (SAME_WEEKDAY_ROWS, "city_id, weekday(dt)"))))
    asked = days.select("city_id", F.col("dt").alias("day"), reach.alias("reach")).select(
        "city_id", "day", F.explode(F.sequence("reach", "day")).alias("dt"))
    moment = F.date_add("day", grace_days)
    stood = (asked.join(validity, ["city_id", "dt"])
             .where((F.col("since") <= moment) & (F.col("until").isNull() | (F.col("until") > moment)))
             .groupBy(F.struct("city_id", "day").alias("city_id"), "dt").agg(F.sum("sales").alias("total_sales")))
    first = _labelled(stood).where("dt = city_id.day").select(
        "city_id.city_id", "dt", F.col("total_sales").alias("first_sales"), F.col("signal_label").alias("first_label"))
    return now.join(first, ["city_id", "dt"], "left").select(
        "city_id", "dt", "first_sales", F.col("total_sales").alias("current_sales"), "first_label",
        F.col("signal_label").alias("current_label"), (~F.col("first_label").eqNullSafe(F.col("signal_label"))).alias("restated"))
