"""Input and record validation: report rule breaks so bad rows can be quarantined.

Every check is a column expression evaluated in one pass over its table; violations are
returned as rows (one per offending record), never raised one at a time, so one bad row
cannot stop a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.sources.panel import DEFAULT_CITIES, HOURS, strict_date

SIGNAL_LABELS = ("drop", "lift", "neutral", "insufficient_history")
CONFIDENCE_LEVELS = ("low", "medium", "high")
RUN_STATUSES = ("completed", "failed", "partial")
EVIDENCE_TYPES = ("observation", "inference", "external", "memory", "statistical")
URGENCY_LEVELS = ("low", "medium", "high")
# Texts that every brief must hold, though they may be empty.
BRIEF_TEXTS = ("headline", "situation", "business_impact", "most_likely_explanation", "recommended_action",
               "owner_function", "expected_benefit")
ALIGNMENT_LABELS = ("aligned", "partial", "misaligned")
EXPECTED_DAYS = 90


def panel_problems(cities=DEFAULT_CITIES) -> Column:
    """Sorted names of the input rules a raw panel row breaks (empty when none)."""
    def hourly(col: str, null_name: str, bad_name: str) -> list[Column]:
        return [F.when(F.col(col).isNull(), F.lit(null_name)),
                F.when(F.col(col).isNotNull() & (F.size(col) != HOURS), F.lit(bad_name))]

    checks = [
        F.when(strict_date(F.col("dt")).isNull(), F.lit("bad_date")),
        F.when(~F.col("city_id").isin(list(cities)) | F.col("city_id").isNull(),
               F.lit("out_of_scope")),
        *hourly("hours_sale", "null_hours_sale", "bad_hours_sale"),
        *hourly("hours_stock_status", "null_stock_status", "bad_stock_status"),
    ]
    return F.array_sort(F.filter(F.array(*checks), lambda p: p.isNotNull()))


def flag_panel(panel: DataFrame, cities=DEFAULT_CITIES) -> DataFrame:
    """Every raw row with its ``problems`` array."""
    return panel.withColumn("problems", panel_problems(cities))


def validate_panel(panel: DataFrame, cities=DEFAULT_CITIES) -> DataFrame:
    """Raw rows breaking at least one rule, each with its sorted problems (repeats kept)."""
    return (flag_panel(panel, cities).filter(F.size("problems") > 0)
            .select("store_id", "product_id", "dt",
                    F.col("ingested_at").cast("timestamp").alias("ingested_at"), "problems"))


def panel_health(panel: DataFrame) -> DataFrame:
    """One row of counts: rows, null and malformed hourly arrays, malformed dates."""
    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("hours_sale").isNull()).alias("null_hours_sale"),
        n(F.col("hours_sale").isNotNull() & (F.size("hours_sale") != HOURS)).alias("bad_hours_sale"),
        n(F.col("hours_stock_status").isNull()).alias("null_stock_status"),
        n(F.col("hours_stock_status").isNotNull() & (F.size("hours_stock_status") != HOURS))
        .alias("bad_stock_status"),
        n(strict_date(F.col("dt")).isNull()).alias("bad_date"))


def validate_coverage(current: DataFrame, expected_days: int = EXPECTED_DAYS) -> DataFrame:
    """Distinct dates, first and last date of the current rows, against the expected span."""
    return (current.agg(F.countDistinct("dt").alias("distinct_dates"),
                        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
            .withColumn("expected_days", F.lit(expected_days).cast("int"))
            .withColumn("passed", F.col("distinct_dates") == F.col("expected_days")))


def _violations(df: DataFrame, table: str, record: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    """(table_name, record, rule) for every rule whose ``ok`` column is not true."""
    broken = F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules])
    return df.select(F.lit(table).alias("table_name"), record.alias("record"),
                     F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))


def validate_records(outcomes: DataFrame, evidence: DataFrame, reviews: DataFrame) -> DataFrame:
    """Run records that break a closed vocabulary, a required field or the ledger's key, listed once per rule.

    A rule has the name of its field. Comparisons are exact: a label in the wrong case or with stray
    spaces is a violation, and so is a null, except for a review without an alignment label.
    """
    vocabularies = {"signal_label": SIGNAL_LABELS, "confidence": CONFIDENCE_LEVELS, "status": RUN_STATUSES,
                    "brief.confidence": CONFIDENCE_LEVELS, "brief.urgency": URGENCY_LEVELS}
    out = _violations(outcomes, "outcomes", F.col("run_id"),
                      [(name, F.col(name).isin(*allowed)) for name, allowed in vocabularies.items()]
                      + [(f"brief.{name}", F.col(f"brief.{name}").isNotNull()) for name in BRIEF_TEXTS])
    item = F.concat_ws("/", "run_id", "id")
    types = _violations(evidence, "evidence_items", item, [("evidence_type", F.col("evidence_type").isin(*EVIDENCE_TYPES))])
    keys = _violations(evidence.groupBy("run_id", "id").count(), "evidence_items", item, [("id", F.col("count") == 1)])
    label = F.col("alignment_label")
    labels = _violations(reviews, "reviews", F.col("run_id"),
                         [("alignment_label", label.isNull() | label.isin(*ALIGNMENT_LABELS))])
    return out.unionByName(types).unionByName(keys).unionByName(labels).distinct()
