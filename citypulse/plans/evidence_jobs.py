"""Entry points for the evidence queries. Each takes ``(spark, base)``."""

from __future__ import annotations

from citypulse.operators import audits, baselines, calendar, evidence, facts, history
from citypulse.plans.jobs import city_day_facts, signal_table, stored_facts
from citypulse.sources.records import current_outcomes, read_table


def _findings(spark, base, fact_rows=None, signals=None):
    fact_rows = fact_rows if fact_rows is not None else city_day_facts(spark, base)
    signals = signals if signals is not None else signal_table(spark, base, fact_rows=fact_rows)
    return evidence.ranked_findings(fact_rows, signals)


def _gaps(spark, base, fact_rows, findings):
    daily = facts.daily_sales(fact_rows)
    return evidence.evidence_gaps(findings, fact_rows, baselines.recent_baseline(daily),
                                  baselines.same_weekday_baseline(daily),
                                  read_table(spark, base, "news_events"))


def driver_findings(spark, base):
    fact_rows = stored_facts(spark, base)
    return evidence.driver_findings(fact_rows, signal_table(spark, base, fact_rows=fact_rows))


def evidence_gaps(spark, base):
    fact_rows = stored_facts(spark, base)
    return _gaps(spark, base, fact_rows, _findings(spark, base, fact_rows)).drop("agreeing_count")


def relevant_domains(spark, base):
    fact_rows = stored_facts(spark, base)
    return evidence.relevant_domains(fact_rows, signal_table(spark, base, fact_rows=fact_rows),
                                     read_table(spark, base, "news_events"))


def evidence_bundle(spark, base):
    fact_rows = stored_facts(spark, base)
    cal = calendar.calendar_facts(fact_rows, read_table(spark, base, "holiday_ranges"))
    return evidence.evidence_bundle(fact_rows, cal, signal_table(spark, base, fact_rows=fact_rows))


def daily_signal_report(spark, base):
    fact_rows = stored_facts(spark, base)
    findings = _findings(spark, base, fact_rows)
    gaps = _gaps(spark, base, fact_rows, findings)
    current = current_outcomes(read_table(spark, base, "outcomes"))
    scores = audits.audit_score(audits.briefs_with_ledger(current,
                                                          read_table(spark, base, "evidence_items")))
    latest = history.latest_outcome(read_table(spark, base, "outcomes"))
    return evidence.daily_signal_report(findings, gaps, latest, scores)
