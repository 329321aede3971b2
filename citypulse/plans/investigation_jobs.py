"""Entry points for investigations, grounding, generation and the evidence cache.

Each takes ``(spark, base)``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from citypulse.operators import (baselines, cache, calendar, context, evidence, facts, generation,
                                 grounding, history, intraday, investigation, profiles, segments,
                                 signals as signal_rules)
from citypulse.plans.evidence_jobs import _findings, _gaps
from citypulse.plans.jobs import signal_table, stored_facts
from citypulse.session import job_folder, materialize
from citypulse.sources import tables
from citypulse.sources.records import current_outcomes, read_table

DEFAULT_BATCH = "batch-0001"
DEFAULT_BUILD = "build-0001"


def _briefs(spark, base):
    fact_rows = stored_facts(spark, base)
    signals = signal_table(spark, base, fact_rows=fact_rows)
    findings = _findings(spark, base, fact_rows, signals)
    gaps = _gaps(spark, base, fact_rows, findings)
    memory = history.memory_as_of(signals, read_table(spark, base, "lessons"))
    return investigation.compose_briefs(findings, gaps, memory), fact_rows, signals


def compose_briefs(spark, base):
    briefs, _, _ = _briefs(spark, base)
    return briefs.select("city_id", "dt", "signal_label", "brief")


def investigate(spark, base, batch_id: str = DEFAULT_BATCH):
    briefs, fact_rows, signals = _briefs(spark, base)
    domains = evidence.relevant_domains(fact_rows, signals, read_table(spark, base, "news_events"))
    return investigation.investigate(briefs, domains, fact_rows, batch_id)


def grounding_context(spark, base):
    fact_rows = stored_facts(spark, base)
    daily = fact_rows.select("city_id", "dt", "total_sales")
    feats = profiles.segment_features(fact_rows)
    return grounding.grounding_context(
        fact_rows.select("city_id", "dt", "total_sales", "store_count"),
        profiles.fleet_summary(daily), profiles.city_normals(daily),
        segments.city_segments(feats), profiles.driver_correlations(fact_rows),
        history.outcome_profiles(current_outcomes(read_table(spark, base, "outcomes"))))


def generate_text(spark, base):
    """Re-read every stored model response with the offline client."""
    prompts = read_table(spark, base, "completions").select(
        F.concat_ws("/", "run_id", F.col("ts").cast("string")).alias("prompt_id"),
        F.col("content").alias("prompt"))
    return generation.generate_text(prompts, generation.echo_client)


def _tool_requests(memos, first_round_only: bool):
    rows = memos.filter(F.col("round") == 1) if first_round_only else memos
    calls = rows.select(F.explode("tool_calls").alias("c"))
    return calls.select(F.col("c.name").alias("tool_name"),
                        cache.canonical_params(F.col("c.arguments")).alias("params"))


def evidence_tools(spark, base, fact_rows):
    """What each evidence tool answers, for every city-day at once, with its default settings."""
    daily = facts.daily_sales(fact_rows)
    signals = signal_table(spark, base, fact_rows=fact_rows)
    cal = calendar.calendar_facts(fact_rows, read_table(spark, base, "holiday_ranges"))
    return {
        "get_sales_context": baselines.sales_context(facts.sales_facts(fact_rows)),
        "get_inventory_context": context.inventory_context(fact_rows),
        "get_pricing_context": context.pricing_context(fact_rows),
        "get_promotions_context": context.promotions_context(fact_rows),
        "get_calendar_weather_context": context.calendar_weather_context(cal, fact_rows),
        "get_intraday_profile": cache.per_day(intraday.intraday_profile(fact_rows)),
        "detect_intraday_shift": cache.per_day(intraday.intraday_shift(fact_rows)),
        "compare_recent_baseline": baselines.recent_baseline(daily),
        "compare_same_weekday_baseline": baselines.same_weekday_baseline(daily),
        "run_stat_analysis": baselines.period_changes(daily),
        "get_signal_evidence": signal_rules.signal_evidence(signals, signals),
        "get_memory_context": history.lessons_before(daily, read_table(spark, base, "lessons")),
        "search_external_events": cache.per_day(history.attach_external_events(
            read_table(spark, base, "news_events"))),
    }


def cached_evidence(spark, base, build_version: str = DEFAULT_BUILD):
    """Answer the first round's tool calls into an empty cache, then all rounds' calls:
    the second pass computes only what the first did not."""
    root = job_folder(spark, "evidence-cache")
    memos = read_table(spark, base, "analyst_memos")
    tools = evidence_tools(spark, base, stored_facts(spark, base))

    def compute(misses):
        return cache.tool_results(misses, tools)

    _, first = cache.cached_evidence(_tool_requests(memos, True), None, build_version, compute)
    tables.append(root, first)
    stored = spark.read.parquet(f"{root}/data")
    answered, new_rows = cache.cached_evidence(_tool_requests(memos, False), stored,
                                               build_version, compute)
    tables.append(root, new_rows)
    return answered


def record_investigations(spark, investigations, root: str):
    """Append each investigation's outcome, evidence items and lesson to append-only logs
    under ``root`` (``outcomes``, ``evidence_items``, ``lessons``). Runs that a log already
    holds are not added again."""
    outcomes = investigations.select(
        "run_id", "city_id", "dt", "signal_label", "confidence", "headline",
        F.lit("completed").alias("status"), "brief", "brief_markdown", "audit_score",
        "audit_passed", "failed_checks")
    items = investigations.select("run_id", "city_id", "dt", F.explode("evidence").alias("e")
                                  ).select("run_id", "city_id", "dt", "e.*")
    lessons = investigations.select("run_id", "city_id", "dt", "signal_label",
                                    F.col("lesson.content").alias("content"),
                                    F.col("lesson.influence_score").alias("influence_score"))
    for name, rows in (("outcomes", outcomes), ("evidence_items", items), ("lessons", lessons)):
        tables.append_new(spark, f"{root}/{name}", rows, ["run_id"])


def append_records(spark, base, batch_id: str = DEFAULT_BATCH):
    """Run one batch of investigations, append its records to the logs and report the rows
    each log now holds."""
    root = job_folder(spark, "run-records")
    investigations = materialize(investigate(spark, base, batch_id))
    record_investigations(spark, investigations, root)
    counts = [spark.read.parquet(f"{root}/{name}/data")
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows")
              for name in ("outcomes", "evidence_items", "lessons")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
