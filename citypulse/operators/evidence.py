"""Evidence around each triggered city-day: domains, driver shifts, gaps and a daily sheet.

The rules here rank associations between a sales movement and its candidate drivers;
they do not prove causes. Driver statistics over the previous week are windows over each
city's fact rows (one shuffle by city for all five drivers); each triggered day's five
findings are then ranked inside one array, so ranking needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.numeric import round_half_up
from citypulse.operators import facts as fact_cols
from citypulse.operators.baselines import city_window
from citypulse.operators.profiles import DRIVERS
from citypulse.operators.signals import SIGNAL_COLUMNS, TRIGGERED

# Assumed direction of each driver's effect on sales: more stockouts lower sales, a higher
# price multiplier (less discount) lowers sales, more promotion raises sales; weather is
# context only.
DRIVER_DIRECTIONS = {
    "stockout_product_rate": -1,
    "avg_discount": -1,
    "activity_product_rate": 1,
    "precpt": 0,
    "avg_temperature": 0,
}
SHIFT_WINDOW = 7
MIN_SHIFT_VALUES = 3
AGREE_Z = 1.0

GAP_SEVERITY = {
    "missing_internal_evidence": "high",
    "baseline_conflict": "medium",
    "weak_causal_link": "medium",
    "missing_external_context": "low",
}

CALENDAR_COLUMNS = ["holiday_flag", "weekday", "is_weekend", "holiday_name_inferred"]
SIGNAL_STRUCT_COLUMNS = [c for c in SIGNAL_COLUMNS if c not in ("city_id", "dt")]


def triggered_keys(signals: DataFrame) -> DataFrame:
    return signals.filter(F.col("signal_label").isin(*TRIGGERED))


def news_keys(news: DataFrame) -> DataFrame:
    """Distinct (city_id, dt) that have at least one stored news result."""
    return news.select("city_id", "dt").distinct().withColumn("has_news", F.lit(True))


def driver_shifts(facts: DataFrame, window: int = SHIFT_WINDOW) -> DataFrame:
    """Per city-day, each driver's z-score against the city's previous ``window`` rows.

    z = (value - mean) / sample std of the non-null values in the frame; null with fewer
    than 3 values or no spread.
    """
    frame = city_window().rowsBetween(-window, -1)
    cols = []
    for d in DRIVERS:
        v = F.col(d).cast("double")
        mean, sd, n = F.avg(v).over(frame), F.stddev_samp(v).over(frame), F.count(v).over(frame)
        z = F.when((n >= MIN_SHIFT_VALUES) & (sd > 0), (v - mean) / sd)
        cols.append(z.alias(f"z_{d}"))
    return facts.select("city_id", "dt", *cols)


def _rank_findings(deviation: Column) -> Column:
    """The five findings of a day as an array ranked by |z| descending, nulls last, then name."""
    items = [F.struct(
        F.lit(d).alias("driver"),
        F.col(f"z_{d}").alias("z"),
        F.coalesce((F.abs(F.col(f"z_{d}")) >= AGREE_Z)
                   & (F.signum(F.lit(float(DRIVER_DIRECTIONS[d])) * F.col(f"z_{d}"))
                      == F.signum(deviation)), F.lit(False)).alias("agrees"))
        for d in DRIVERS]

    def cmp(a, b):
        # |z| is compared at 9 decimals so that drivers whose shifts are equal up to
        # floating noise tie and fall back to the name order.
        az, bz = round_half_up(F.abs(a["z"]), 9), round_half_up(F.abs(b["z"]), 9)
        return (F.when(az.isNull() & bz.isNull(),
                       F.when(a["driver"] < b["driver"], -1).otherwise(1))
                .when(az.isNull(), 1).when(bz.isNull(), -1)
                .when(az > bz, -1).when(az < bz, 1)
                .when(a["driver"] < b["driver"], -1).otherwise(1))
    return F.array_sort(F.array(*items), cmp)


def ranked_findings(facts: DataFrame, signals: DataFrame,
                    window: int = SHIFT_WINDOW) -> DataFrame:
    """Triggered city-days with ``findings``: the ranked array of driver structs."""
    shifts = driver_shifts(facts, window)
    days = triggered_keys(signals).select("city_id", "dt", "signal_label", "deviation_pct",
                                          "priority_score", "signal_strength", "goal_method")
    return (days.join(shifts, ["city_id", "dt"], "left")
            .select("city_id", "dt", "signal_label", "deviation_pct", "priority_score",
                    "signal_strength", "goal_method",
                    _rank_findings(F.col("deviation_pct")).alias("findings")))


def driver_findings(facts: DataFrame, signals: DataFrame, window: int = SHIFT_WINDOW) -> DataFrame:
    """One row per triggered city-day and driver: z, agreement and rank."""
    return (ranked_findings(facts, signals, window)
            .select("city_id", "dt", F.posexplode("findings").alias("pos", "f"))
            .select("city_id", "dt", F.col("f.driver").alias("driver"), F.col("f.z").alias("z"),
                    F.col("f.agrees").alias("agrees"), (F.col("pos") + 1).cast("int").alias("rank")))


def evidence_bundle(facts: DataFrame, calendar: DataFrame, signals: DataFrame) -> DataFrame:
    """One nested record per triggered city-day with the seven evidence domains."""
    def domain(cols, zero=()):
        return F.struct(*[(F.coalesce(F.col(c), F.lit(0)) if c in zero else F.col(c)).alias(c)
                          for c in cols])

    counts = {"stockout_product_count", "severe_stockout_product_count",
              "full_stockout_product_count", "discounted_product_count",
              "deep_discounted_product_count"}
    f = facts.withColumn("__fact_row", F.lit(True))
    cal = calendar.select("city_id", "dt", *[F.col(c).alias(f"cal_{c}") for c in CALENDAR_COLUMNS],
                          F.lit(True).alias("__cal_row"))
    sig = triggered_keys(signals).select("city_id", "dt",
                                         F.struct(*SIGNAL_STRUCT_COLUMNS).alias("signal"))
    joined = sig.join(f, ["city_id", "dt"], "left").join(cal, ["city_id", "dt"], "left")
    present = F.col("__fact_row").isNotNull()

    def when_present(struct: Column, flag: Column = present) -> Column:
        return F.when(flag, struct)

    calendar_struct = F.struct(*[F.col(f"cal_{c}").alias(c) for c in CALENDAR_COLUMNS])
    return joined.select(
        "city_id", "dt", "signal",
        when_present(domain(fact_cols.SALES_COLUMNS)).alias("sales"),
        when_present(domain(fact_cols.INVENTORY_COLUMNS, counts)).alias("inventory"),
        when_present(domain(fact_cols.PRICING_COLUMNS, counts)).alias("pricing"),
        when_present(domain(fact_cols.PROMOTION_COLUMNS)).alias("promotions"),
        when_present(calendar_struct, F.col("__cal_row").isNotNull()).alias("calendar"),
        when_present(domain(fact_cols.WEATHER_FACT_COLUMNS)).alias("weather"))


def relevant_domains(facts: DataFrame, signals: DataFrame, news: DataFrame) -> DataFrame:
    """One row per triggered city-day and evidence domain worth examining."""
    joined = (triggered_keys(signals).select("city_id", "dt")
              .join(facts.select("city_id", "dt", "stockout_product_rate",
                                 "discounted_product_rate", "activity_product_rate",
                                 F.lit(True).alias("__fact")), ["city_id", "dt"], "left")
              .join(news_keys(news), ["city_id", "dt"], "left"))

    def maybe(name: str, cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    has_fact = F.col("__fact").isNotNull()
    domains = F.array(
        F.lit("statistics"),
        maybe("sales", has_fact),
        maybe("calendar", has_fact),
        maybe("inventory", F.col("stockout_product_rate") > 0),
        maybe("pricing", F.col("discounted_product_rate") > 0),
        maybe("promotions", F.col("activity_product_rate") > 0),
        maybe("news", F.col("has_news")))
    return joined.select("city_id", "dt", F.explode(F.filter(domains, lambda d: d.isNotNull()))
                         .alias("domain"))


def evidence_gaps(findings: DataFrame, facts: DataFrame, recent: DataFrame, same: DataFrame,
                  news: DataFrame) -> DataFrame:
    """Typed gaps and a confidence ceiling for every triggered city-day.

    ``findings`` comes from :func:`ranked_findings`; ``recent`` and ``same`` are the recent
    and same-weekday baselines (``pct_change`` per city-day).
    """
    joined = (findings
              .join(facts.select("city_id", "dt", F.lit(True).alias("__fact")),
                    ["city_id", "dt"], "left")
              .join(recent.select("city_id", "dt", F.col("pct_change").alias("__r")),
                    ["city_id", "dt"], "left")
              .join(same.select("city_id", "dt", F.col("pct_change").alias("__s")),
                    ["city_id", "dt"], "left")
              .join(news_keys(news), ["city_id", "dt"], "left"))
    agreeing = F.size(F.filter("findings", lambda f: f["agrees"]))
    conflict = (F.col("__r").isNotNull() & F.col("__s").isNotNull()
                & (F.signum(F.col("__r")) * F.signum(F.col("__s")) < 0))
    gap_list = F.array(
        F.when(F.col("__fact").isNull(), F.lit("missing_internal_evidence")),
        F.when(conflict, F.lit("baseline_conflict")),
        F.when(agreeing == 0, F.lit("weak_causal_link")),
        F.when(F.col("has_news").isNull(), F.lit("missing_external_context")))
    gaps = F.array_sort(F.array_distinct(F.filter(gap_list, lambda g: g.isNotNull())))
    severities = F.transform(gaps, lambda g: F.create_map(
        *[x for k, v in GAP_SEVERITY.items() for x in (F.lit(k), F.lit(v))])[g])
    only_low = F.forall(severities, lambda s: s == "low")
    ceiling = (F.when(F.exists(severities, lambda s: s == "high") | (agreeing == 0), "low")
               .when((agreeing >= 2) & only_low, "high")
               .otherwise("medium"))
    return joined.select("city_id", "dt", gaps.alias("gaps"), ceiling.alias("ceiling"),
                         agreeing.alias("agreeing_count"))


def daily_signal_report(findings: DataFrame, gaps: DataFrame, latest: DataFrame,
                        scores: DataFrame) -> DataFrame:
    """Each triggered day with agreeing drivers, gaps, ceiling and its latest outcome's audit."""
    agreeing = F.transform(F.filter("findings", lambda f: f["agrees"]), lambda f: f["driver"])
    audited = latest.select("city_id", "dt", F.col("run_id").alias("latest_run")).join(
        scores.select(F.col("run_id").alias("latest_run"), F.col("passed").alias("audit_passed")),
        "latest_run", "left")
    return (findings.select("city_id", "dt", "signal_label", "priority_score",
                            agreeing.alias("agreeing_drivers"))
            .join(gaps.select("city_id", "dt", "gaps", "ceiling"), ["city_id", "dt"], "left")
            .join(audited, ["city_id", "dt"], "left")
            .select("city_id", "dt", "signal_label", "priority_score", "agreeing_drivers", "gaps",
                    "ceiling", "latest_run", "audit_passed"))
