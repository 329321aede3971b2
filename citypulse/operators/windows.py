"""Evidence over windows of any length: means of earlier days by two look-ups in running totals.

Investigators choose how far back a comparison looks. Instead of one pass per length, each city's days get
running totals once; the mean of the last ``n`` days is then the difference of two of them. Calls and days meet in
equi-joins, so any number of calls with any mix of lengths costs the same few joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.functions.numeric import pct_change
from citypulse.operators.intraday import daily_shares, largest_moves
from citypulse.sources import tables
from citypulse.sources.panel import HOURS

CALL = ["tool_name", "city_id", "dt", "parameter"]
# The lengths each tool accepts.
PARAMETERS = {"compare_recent_baseline": (3, 28), "compare_same_weekday_baseline": (2, 8), "detect_intraday_shift": (3, 21)}


def earlier_means(calls: DataFrame, series: DataFrame, width: int) -> DataFrame:
    """The calls with ``found``, the day's ``now`` and ``mean``, element by element, of earlier days.

    ``series`` has city_id, dt, a ``part`` of each city whose days are compared with each other, and ``now``, an
    array of ``width`` numbers. The mean covers up to ``parameter`` earlier rows; it is null without any.
    """
    order = Window.partitionBy("city_id", "part").orderBy("dt")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = series.select("city_id", "part", "dt", "now", (F.row_number().over(order) - 1).alias("at"), F.array(
        *(F.coalesce(F.sum(F.col("now")[k]).over(earlier), F.lit(0.0)) for k in range(width))).alias("before"))
    start = totals.select("city_id", "part", F.col("at").alias("from"), F.col("before").alias("skipped"))
    mean = F.when(F.col("at") > F.col("from"), F.transform(
        F.arrays_zip("before", "skipped"), lambda x: (x["before"] - x["skipped"]) / (F.col("at") - F.col("from"))))
    return (calls.join(totals, ["city_id", "dt"], "left")
            .withColumn("from", F.greatest(F.col("at") - F.col("parameter"), F.lit(0)))
            .join(start, ["city_id", "part", "from"], "left")
            .select(*CALL, F.col("at").isNotNull().alias("found"), "now", mean.alias("mean")))


def answer_calls(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """What each comparison tool answers for the given city-days and lengths.

    ``calls`` has tool_name, city_id, dt and parameter; ``facts`` city-day facts. The two baseline tools
    give current_sales, baseline_sales and delta_pct; detect_intraday_shift gives notable_hours, the hours whose
    share of sales moved most. ``found`` is false, and all results null, for a day without facts.
    """
    total = F.array("total_sales")
    series = {"compare_recent_baseline": (F.lit(0), total, 1), "compare_same_weekday_baseline": (F.weekday("dt"), total, 1),
              "detect_intraday_shift": (F.lit(0), daily_shares(F.col("hourly_sales"), F.col("total_sales")), HOURS)}
    answers = []
    for tool, (part, now, width) in series.items():
        low, high = PARAMETERS[tool]
        means = earlier_means(calls.where((F.col("tool_name") == tool) & F.col("parameter").between(low, high)),
                              facts.select("city_id", "dt", part.alias("part"), now.alias("now")), width)
        hourly = tool == "detect_intraday_shift"
        sales, baseline = (F.lit(None).cast("double") if hourly else F.col(c)[0] for c in ("now", "mean"))
        hours = largest_moves(F.col("now"), F.coalesce("mean", F.array_repeat(F.lit(0.0), HOURS)))
        answers.append(means.select(
            *CALL, "found", sales.alias("current_sales"), baseline.alias("baseline_sales"),
            pct_change(sales, baseline).alias("delta_pct"),
            F.when(F.col("found") & F.lit(hourly), hours).alias("notable_hours")))
    return reduce(DataFrame.unionByName, answers)


def cached_answers(spark: SparkSession, root: str, calls: DataFrame, facts: DataFrame, build_version: str) -> DataFrame:
    """Answer the calls from the store at ``root``, computing and storing only those it lacks.

    Answers are stored under tool, city-day, parameter and build version, also those without a result, so
    each is computed once per build. ``cache_hit`` tells which were there before.
    """
    calls = calls.select(*CALL).distinct()
    held = tables.read_if_present(spark.read.parquet, f"{root}/data")
    known = calls.limit(0) if held is None else held.where(F.col("build_version") == build_version).select(*CALL)
    missing = calls.join(known, CALL, "left_anti")
    tables.append(root, answer_calls(missing, facts).withColumn("build_version", F.lit(build_version)))
    stored = spark.read.parquet(f"{root}/data").where(F.col("build_version") == build_version).drop("build_version")
    return (stored.join(calls, CALL, "left_semi").join(known.withColumn("hit", F.lit(True)), CALL, "left")
            .withColumn("cache_hit", F.coalesce("hit", F.lit(False))).drop("hit"))
