"""Deterministic investigations of triggered city-days, as one composed DataFrame plan.

For every drop or lift the plan gathers the evidence domains worth examining, ranks the
driver shifts, types the evidence gaps, writes a fourteen-field decision brief, builds its
evidence ledger, audits it, renders it as markdown and distils a lesson, and attaches the
city's lessons from strictly earlier days. Every step is a join or an expression over all
triggered days at once; nothing loops over cities or days.

The rules rank associations between a movement and its drivers; they do not prove causes,
and the wording says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.operators import audits, markdown

# Plain-language name of each driver, the function that owns it and the action it suggests.
DRIVER_WORDS = {
    "stockout_product_rate": "stockout rate",
    "avg_discount": "average price multiplier",
    "activity_product_rate": "promotion coverage",
    "precpt": "rainfall",
    "avg_temperature": "temperature",
}
DRIVER_OWNERS = {
    "stockout_product_rate": "supply_chain",
    "avg_discount": "pricing",
    "activity_product_rate": "marketing",
    "precpt": "operations",
    "avg_temperature": "operations",
}
DRIVER_ACTIONS = {
    "stockout_product_rate": "Review replenishment timing and shelf availability across the city",
    "avg_discount": "Review the depth and coverage of current price reductions",
    "activity_product_rate": "Review which promotions were running and their reach",
    "precpt": "Check whether weather-related demand shifts repeat on similar days",
    "avg_temperature": "Check whether temperature-related demand shifts repeat on similar days",
}
DEFAULT_OWNER = "analytics"
# The figures that a ledger item quotes for each evidence domain.
DOMAIN_FIGURES = {
    "statistics": ("deviation_pct", "priority_score"),
    "sales": ("total_sales", "active_product_count"),
    "calendar": ("holiday_flag",),
    "inventory": ("stockout_product_rate", "avg_stockout_hours"),
    "pricing": ("avg_discount", "discounted_product_rate"),
    "promotions": ("activity_product_rate", "activity_sales_share"),
}
REVIEW_HORIZON = "2 weeks"
INSUFFICIENT = "insufficient evidence"
GAP_WORDS = {
    "missing_internal_evidence": "A fact table row for this day is missing",
    "baseline_conflict": "The recent and same-weekday baselines disagree in direction",
    "weak_causal_link": "No candidate driver moved in the direction of the signal",
    "missing_external_context": "No stored news result covers this city and day",
}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[key]


def _words(driver: Column) -> Column:
    return _lookup(DRIVER_WORDS, driver)


def _measured(findings: Column) -> Column:
    """The drivers with enough history to tell how far they moved."""
    return F.filter(findings, lambda f: f["z"].isNotNull())


def compose_briefs(findings: DataFrame, gaps: DataFrame, memory: DataFrame) -> DataFrame:
    """The fourteen brief fields for each triggered day.

    ``findings`` holds ranked driver findings per day (``ranked_findings``), ``gaps`` the
    typed gaps and ceiling, ``memory`` the prior lessons per day. The best-ranked agreeing
    driver gives the explanation, owner, action and first metric to watch; the other
    agreeing drivers become alternatives; the gaps become unknowns. Confidence is the ceiling that the
    gaps allow, lowered to what the number of measured drivers supports, and low without an explanation.
    """
    joined = (findings.join(gaps.select("city_id", "dt", "gaps", "ceiling"), ["city_id", "dt"], "left")
              .join(memory, ["city_id", "dt"], "left"))
    agreeing = F.filter("findings", lambda f: f["agrees"])
    top = F.try_element_at(agreeing, F.lit(1))
    has_top = F.size(agreeing) > 0
    direction = F.when(F.col("signal_label") == "drop", "fell").otherwise("rose")
    day = F.date_format("dt", "yyyy-MM-dd")
    label = F.col("signal_label")
    dev = F.format_string("%.1f%%", F.abs(F.col("deviation_pct")))
    strength_of = F.when(F.abs(F.col("deviation_pct")) >= 25, "high").when(
        F.abs(F.col("deviation_pct")) >= 15, "medium").otherwise("low")
    headline = F.format_string("City %d %s on %s: sales %s %s against expected sales",
                               F.col("city_id"), label, day, direction, dev)
    explanation = F.when(has_top, F.format_string(
        "The %s moved %.1f standard deviations from its previous week, in the direction that "
        "matches the %s; this is an association, not a proven cause.",
        _words(top["driver"]), F.abs(top["z"]), label)).otherwise(F.lit(
            "There is " + INSUFFICIENT + ": no candidate driver moved in the direction of "
            "the signal."))
    alternatives = F.transform(F.slice(agreeing, 2, 4), lambda f: F.format_string(
        "The %s also moved %.1f standard deviations in the same direction",
        _words(f["driver"]), F.abs(f["z"])))
    evidence_summary = F.transform("findings", lambda f: F.format_string(
        "%s shift: %s", _words(f["driver"]),
        F.when(f["z"].isNotNull(), F.format_string("%.2f standard deviations", f["z"]))
        .otherwise(F.lit("not enough history"))))
    unknowns = F.transform(F.coalesce(F.col("gaps"), F.array().cast("array<string>")),
                           lambda g: _lookup(GAP_WORDS, g))
    metrics = F.when(has_top, F.array(top["driver"], F.lit("total_sales"))).otherwise(
        F.array(F.lit("total_sales")))
    urgency = (F.when(F.col("signal_strength").isin("strong", "extreme"), "high")
               .when(F.col("signal_strength") == "moderate", "medium").otherwise("low"))
    caveats = F.array(
        F.lit("Findings rank associations between daily city facts and do not prove causes"),
        F.format_string("The deviation is measured against %s expected sales",
                        F.col("goal_method")))
    brief = F.struct(
        headline.alias("headline"),
        F.when(has_top, _calibrated(F.coalesce(F.col("ceiling"), F.lit("low")), F.size(_measured(F.col("findings")))))
        .otherwise("low").alias("confidence"),
        F.format_string("Daily sales in city %d %s by %s on %s, a %s signal of %s strength.",
                        F.col("city_id"), direction, dev, day, label,
                        F.col("signal_strength")).alias("situation"),
        F.format_string("A %s-size movement in city-level daily sales amount.", strength_of)
        .alias("business_impact"),
        explanation.alias("most_likely_explanation"),
        evidence_summary.alias("evidence_summary"),
        F.when(has_top, _lookup(DRIVER_ACTIONS, top["driver"])).otherwise(F.lit(
            "Collect more evidence before acting; monitor the next days")).alias("recommended_action"),
        alternatives.alias("alternatives"),
        F.when(has_top, _lookup(DRIVER_OWNERS, top["driver"])).otherwise(F.lit(DEFAULT_OWNER))
        .alias("owner_function"),
        urgency.alias("urgency"),
        F.lit("Earlier correction of the movement if the association holds").alias("expected_benefit"),
        F.struct(metrics.alias("metrics_to_watch"), F.lit(REVIEW_HORIZON).alias("review_horizon"),
                 F.format_string("Escalate if the %s repeats on the next same weekday", label)
                 .alias("escalation_trigger")).alias("monitoring_plan"),
        unknowns.alias("unknowns"),
        caveats.alias("caveats"))
    return joined.select("city_id", "dt", "signal_label", "signal_strength", "priority_score",
                         "deviation_pct", "findings", F.coalesce("gaps", F.array().cast("array<string>")).alias("gaps"),
                         "ceiling",
                         F.coalesce("prior_lessons", F.array().cast("array<string>"))
                         .alias("prior_lessons"),
                         brief.alias("brief"))


def domain_figures(columns: list[str]) -> Column:
    """Map from evidence domain to its figures of the day in words, from those of ``columns``."""
    def words(name: str) -> Column:
        value = F.col(name) if name == "holiday_flag" else F.round(F.col(name), 4)
        return F.concat(F.lit(name.replace("_", " ") + " "), F.coalesce(value.cast("string"), F.lit("not known")))
    return F.create_map(*[x for domain, names in DOMAIN_FIGURES.items() for x in (
        F.lit(domain), F.concat_ws(", ", *[words(n) for n in names if n in columns]))])


def ledger_items(domains: Column, findings: Column, figures: Column) -> Column:
    """One observation per examined domain (news is external) with its figures, then one inference
    per driver whose shift is known, whether it supports the signal or not; ids ev_001 upward."""
    observed = F.transform(domains, lambda d: F.struct(
        d.alias("source"),
        F.concat(F.lit("get_"), d, F.lit("_context")).alias("tool_name"),
        F.when(d == "news", "external").otherwise("observation").alias("evidence_type"),
        F.coalesce(F.concat(d, F.lit(": "), figures[d]),
                   F.concat(F.lit("Stored "), d, F.lit(" results cover the day"))).alias("summary")))
    inferred = F.transform(_measured(findings), lambda f: F.struct(
        f["driver"].alias("source"),
        F.lit(None).cast("string").alias("tool_name"),
        F.lit("inference").alias("evidence_type"),
        F.format_string("%s shift of %.2f standard deviations %s the signal", _words(f["driver"]), f["z"],
                        F.when(f["agrees"], "agrees with").otherwise("does not explain")).alias("summary")))
    items = F.concat(observed, inferred)
    return F.transform(items, lambda it, i: F.struct(
        F.format_string("ev_%03d", i + 1).alias("id"), it["source"].alias("source"),
        it["tool_name"].alias("tool_name"), it["evidence_type"].alias("evidence_type"),
        it["summary"].alias("summary")))


def _calibrated(confidence: Column, inferences: Column) -> Column:
    """Lower the confidence until the calibration audit holds."""
    return (F.when((confidence == "high") & (inferences >= audits.CALIBRATION_MIN_INFERENCES["high"]),
                   "high")
            .when(confidence.isin("high", "medium")
                  & (inferences >= audits.CALIBRATION_MIN_INFERENCES["medium"]), "medium")
            .otherwise("low"))


def investigate(briefs: DataFrame, domains: DataFrame, facts: DataFrame, batch_id: str) -> DataFrame:
    """An audited outcome and a lesson for every composed brief.

    The brief's confidence was already lowered to what its inference items support, so the
    calibration audit holds. ``domains`` lists (city_id, dt, domain) rows and ``facts`` holds
    the city-day figures that the evidence items quote. Each outcome gets a run id made of the
    batch id, city and date, so rerunning a batch reproduces the same ids.
    """
    dom = domains.groupBy("city_id", "dt").agg(F.sort_array(F.collect_list("domain")).alias("domains"))
    quoted = {n for names in DOMAIN_FIGURES.values() for n in names}
    rows = briefs.join(dom, ["city_id", "dt"], "left").join(
        facts.select("city_id", "dt", *sorted(quoted & set(facts.columns))), ["city_id", "dt"], "left")
    base = rows.withColumn(
        "evidence", ledger_items(F.coalesce("domains", F.array().cast("array<string>")),
                                 F.col("findings"), domain_figures(rows.columns)))
    n_items = F.size("evidence")
    n_inf = F.size(F.filter("evidence", lambda e: e["evidence_type"] == "inference"))
    n_ext = F.size(F.filter("evidence", lambda e: e["evidence_type"] == "external"))
    counted = base.select(
        "*", n_items.alias("ledger_items"), n_inf.alias("inference_items"),
        n_ext.alias("external_items"),
        F.format_string("%s_%d_%s", F.lit(batch_id), F.col("city_id"),
                        F.date_format("dt", "yyyyMMdd")).alias("run_id"))
    keep = tuple(counted.columns)
    scored = audits.audit_score(counted, keep).withColumnRenamed("passed", "audit_passed")
    md = markdown.render_brief(F.col("city_id"), F.col("dt"), F.col("signal_label"), F.col("brief"))
    lesson_lines = F.concat(
        F.array(F.format_string("- %s in city %d went with %s", F.col("signal_label"),
                                F.col("city_id"),
                                F.coalesce(F.try_element_at(F.transform(
                                    F.filter("findings", lambda f: f["agrees"]),
                                    lambda f: _words(f["driver"])), F.lit(1)), F.lit(INSUFFICIENT)))),
        F.transform(F.col("gaps"), lambda g: F.concat(F.lit("- open gap: "), g)))
    return (scored
            .select("run_id", "city_id", "dt", "signal_label", "priority_score",
                    F.col("brief.headline").alias("headline"),
                    F.col("brief.confidence").alias("confidence"),
                    "brief", md.alias("brief_markdown"), "evidence", "gaps", "ceiling",
                    F.col("score").alias("audit_score"), "audit_passed", "failed_checks",
                    F.struct(F.concat_ws("\n", F.lit("Lessons:"), F.array_join(lesson_lines, "\n"))
                             .alias("content"),
                             F.lit(markdown.DEFAULT_INFLUENCE).alias("influence_score"))
                    .alias("lesson"),
                    "prior_lessons"))
