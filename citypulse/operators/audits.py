"""Deterministic audits of decision briefs and their evidence ledgers.

Each run's current brief is checked by eight rules. Ledger facts are first reduced to one
row of counts per run and then joined to the briefs, so the join moves one small row per
run however long a ledger is. All patterns are Java regular expressions evaluated inside
the JVM; ``(?U)`` makes ``\\s``, ``\\d`` and ``\\b`` Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.text import blank_to_empty, strip_ws

# Wording that treats sales as money: a dollar amount, a currency code, or a figure given for a money word.
CURRENCY_WORDING = r"(?iU)\$\s*\d|\b(usd|cny)\b|\b(revenue|profit|margin)\s+(of|is|was|at|:)\s*[$\d]"

# Wording that blames one product or store, for which there is no evidence: a product or SKU followed by its
# name, a store followed by its number, or a cause placed at product or store level.
SCOPE_WORDING = (r"(?iU)\b(product|sku)\s+(#|id )?[a-z0-9_-]|\bstore(\s+(#|id )?|[_-])\d"
                 r"|\b(product|store)\s+level\s+(root cause|drove|caused|is responsible)")

PARSE_FAILURE_PREFIX = "decision brief parsing failed"

# Check names with their severities, in the order they are evaluated.
CHECKS = (
    ("no_currency_terms", "high"),
    ("no_product_store_root_cause", "high"),
    ("evidence_non_empty", "medium"),
    ("headline_non_empty", "medium"),
    ("confidence_calibration", "medium"),
    ("unknowns_when_thin_evidence", "low"),
    ("external_not_sole_source", "medium"),
    ("monitoring_plan_populated", "low"),
)
# Points deducted (out of 100) for one failed check of each severity.
PENALTY_POINTS = {"high": 25, "medium": 10, "low": 5}
PASS_SCORE = 0.5
CALIBRATION_MIN_INFERENCES = {"high": 5, "medium": 2}
THIN_LEDGER_ITEMS = 3


def ledger_counts(evidence: DataFrame) -> DataFrame:
    """Per run: all items, inference items and external items of its ledger."""
    kind = F.col("evidence_type")
    return evidence.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ledger_items"),
        F.count(F.when(kind == "inference", 1)).alias("inference_items"),
        F.count(F.when(kind == "external", 1)).alias("external_items"))


def briefs_with_ledger(current_outcomes: DataFrame, evidence: DataFrame) -> DataFrame:
    """``run_id``, ``brief`` and ledger counts (0 for a run without items)."""
    counts = ledger_counts(evidence)
    return (current_outcomes.select("run_id", "brief")
            .join(counts, "run_id", "left")
            .select("run_id", "brief",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                      for c in ("ledger_items", "inference_items", "external_items")]))


def _joined(items: Column) -> Column:
    return F.coalesce(F.array_join(items, " "), F.lit(""))


def narrative_text(brief: Column) -> Column:
    """All narrative fields of a brief joined by spaces, nulls as empty."""
    singles = [blank_to_empty(brief[f]) for f in ("headline", "situation", "business_impact",
                                                   "most_likely_explanation",
                                                   "recommended_action", "expected_benefit")]
    lists = [brief[f] for f in ("evidence_summary", "unknowns", "caveats", "alternatives")]
    return F.concat_ws(" ", *singles, *[_joined(x) for x in lists])


def check_columns(b: Column | None = None) -> dict[str, Column]:
    """Each check's ``passed`` flag over a row of :func:`briefs_with_ledger`."""
    brief = F.col("brief") if b is None else b
    n_items = F.col("ledger_items")
    scope_text = F.concat_ws(" ", blank_to_empty(brief["most_likely_explanation"]),
                             blank_to_empty(brief["recommended_action"]))
    headline = strip_ws(blank_to_empty(brief["headline"]))
    confidence = F.coalesce(brief["confidence"], F.lit("low"))
    needed = (F.when(confidence == "high", CALIBRATION_MIN_INFERENCES["high"])
              .when(confidence == "medium", CALIBRATION_MIN_INFERENCES["medium"])
              .otherwise(0))
    metrics = brief["monitoring_plan"]["metrics_to_watch"]
    return {
        "no_currency_terms": ~narrative_text(brief).rlike(CURRENCY_WORDING),
        "no_product_store_root_cause": ~scope_text.rlike(SCOPE_WORDING),
        "evidence_non_empty": n_items > 0,
        "headline_non_empty": (headline != "")
        & ~F.lower(headline).startswith(PARSE_FAILURE_PREFIX),
        "confidence_calibration": F.col("inference_items") >= needed,
        "unknowns_when_thin_evidence": (n_items >= THIN_LEDGER_ITEMS)
        | (F.coalesce(F.size(brief["unknowns"]), F.lit(0)) > 0),
        "external_not_sole_source": (n_items == 0) | (F.col("external_items") < n_items),
        "monitoring_plan_populated": brief["monitoring_plan"].isNotNull()
        & (F.coalesce(F.size(metrics), F.lit(0)) > 0),
    }


def audit_one(briefs: DataFrame, name: str) -> DataFrame:
    """``run_id, passed, severity`` of one named check."""
    severity = dict(CHECKS)[name]
    return briefs.select("run_id", check_columns()[name].alias("passed"),
                         F.lit(severity).alias("severity"))


def checks_array(briefs: DataFrame, keep: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """The ``keep`` columns and ``checks``: an array of (name, passed, severity) structs."""
    cols = check_columns()
    structs = [F.struct(F.lit(n).alias("name"), cols[n].alias("passed"),
                        F.lit(s).alias("severity")) for n, s in CHECKS]
    return briefs.select(*keep, F.array(*structs).alias("checks"))


def audit_score(briefs: DataFrame, keep: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Score from the eight checks, pass flag and sorted names of failed checks.

    score = max(0, 100 - 25 per failed high, 10 per failed medium, 5 per failed low) / 100,
    summed in whole points so the 0.5 boundary is exact. ``keep`` columns are carried
    through unchanged.
    """
    failed = F.filter(F.col("checks"), lambda c: ~c["passed"])
    points = F.aggregate(failed, F.lit(0), lambda acc, c: acc + F.when(
        c["severity"] == "high", PENALTY_POINTS["high"]).when(
        c["severity"] == "medium", PENALTY_POINTS["medium"]).otherwise(PENALTY_POINTS["low"]))
    score = F.greatest(F.lit(0), F.lit(100) - points).cast("double") / F.lit(100.0)
    return (checks_array(briefs, keep)
            .select(*keep, score.alias("score"),
                    F.array_sort(F.transform(failed, lambda c: c["name"])).alias("failed_checks"))
            .select(*keep, "score", (F.col("score") >= PASS_SCORE).alias("passed"),
                    "failed_checks"))
