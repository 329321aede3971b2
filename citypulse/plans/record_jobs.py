"""Entry points over the stored run records. Each takes ``(spark, base)``.

Run records arrive with repeats: an outcome recorded twice keeps its latest row, and the
audits read only those current outcomes.
"""

from __future__ import annotations

from citypulse.operators import (audits, history, ledger, markdown, responses)
from citypulse.plans.jobs import signal_table
from citypulse.session import materialize
from citypulse.sources.records import current_outcomes, read_table


def _current(spark, base):
    return current_outcomes(read_table(spark, base, "outcomes"))


def _briefs(spark, base):
    return audits.briefs_with_ledger(_current(spark, base), read_table(spark, base, "evidence_items"))


# ---- audits ------------------------------------------------------------------------------

def audit_currency(spark, base):
    return audits.audit_one(_briefs(spark, base), "no_currency_terms")


def audit_scope(spark, base):
    return audits.audit_one(_briefs(spark, base), "no_product_store_root_cause")


def audit_evidence_present(spark, base):
    return audits.audit_one(_briefs(spark, base), "evidence_non_empty")


def audit_headline(spark, base):
    return audits.audit_one(_briefs(spark, base), "headline_non_empty")


def audit_calibration(spark, base):
    return audits.audit_one(_briefs(spark, base), "confidence_calibration")


def audit_unknowns(spark, base):
    return audits.audit_one(_briefs(spark, base), "unknowns_when_thin_evidence")


def audit_source_mix(spark, base):
    return audits.audit_one(_briefs(spark, base), "external_not_sole_source")


def audit_monitoring(spark, base):
    return audits.audit_one(_briefs(spark, base), "monitoring_plan_populated")


def audit_score(spark, base):
    return audits.audit_score(_briefs(spark, base))


# ---- responses ---------------------------------------------------------------------------

def parse_responses(spark, base):
    return responses.parse_responses(read_table(spark, base, "completions"))


def review_outcomes(spark, base, batch_id: str = "review-0001",
                    created_at: str = "2024-06-26 00:00:00"):
    briefs = _briefs(spark, base)
    return responses.review_outcomes(_current(spark, base), audits.audit_score(briefs),
                                     audits.checks_array(briefs),
                                     read_table(spark, base, "completions"), batch_id, created_at)


# ---- history -----------------------------------------------------------------------------

def latest_outcome(spark, base):
    return history.latest_outcome(read_table(spark, base, "outcomes"))


def memory_context(spark, base, limit: int = history.MEMORY_LIMIT):
    return history.memory_context(read_table(spark, base, "lessons"), _current(spark, base), limit)


def outcome_feed(spark, base, city: int = 0, pin_date: str = "2024-05-01"):
    return history.outcome_feed(_current(spark, base), city, pin_date)


def recent_activity(spark, base):
    return history.recent_activity(read_table(spark, base, "run_log"),
                                   read_table(spark, base, "completions"),
                                   read_table(spark, base, "lessons"),
                                   read_table(spark, base, "reviews"))


def top_weaknesses(spark, base):
    return history.top_weaknesses(read_table(spark, base, "reviews"))


def outcome_profiles(spark, base):
    return history.outcome_profiles(_current(spark, base))


def batch_summary(spark, base):
    return history.batch_summary(read_table(spark, base, "reviews"))


def run_usage(spark, base):
    return history.run_usage(read_table(spark, base, "analyst_memos"),
                             read_table(spark, base, "completions"))


def sequence_events(spark, base):
    return history.sequence_events(read_table(spark, base, "run_log"))


def memory_as_of(spark, base, limit: int = history.MEMORY_LIMIT):
    return history.memory_as_of(materialize(signal_table(spark, base)), read_table(spark, base, "lessons"), limit)


def scenario_agreement(spark, base):
    return history.scenario_agreement(read_table(spark, base, "scenarios"), signal_table(spark, base))


def attach_external_events(spark, base, max_results: int = 5):
    return history.attach_external_events(read_table(spark, base, "news_events"),
                                          max_results=max_results)


# ---- ledger ------------------------------------------------------------------------------

def evidence_ledger(spark, base):
    return ledger.evidence_ledger(read_table(spark, base, "analyst_memos"))


def numeric_faithfulness(spark, base):
    return ledger.numeric_faithfulness(read_table(spark, base, "analyst_memos"))


# ---- markdown ----------------------------------------------------------------------------

def extract_fields(spark, base):
    return markdown.extract_fields(_current(spark, base))


def extract_lessons(spark, base):
    return markdown.extract_lessons(read_table(spark, base, "lessons"))


def split_sections(spark, base):
    return markdown.split_sections(_current(spark, base))


def repair_text(spark, base):
    return markdown.repair_text(_current(spark, base))


def sanitize_terms(spark, base):
    return markdown.sanitize_terms(_current(spark, base))


def language_issues(spark, base):
    return markdown.language_issues(_current(spark, base))


def render_briefs(spark, base):
    return markdown.render_briefs(_current(spark, base))


def parse_briefs(spark, base):
    return responses.parse_briefs(read_table(spark, base, "completions"))


def parse_critic_reviews(spark, base):
    return responses.parse_critic_reviews(read_table(spark, base, "completions"))
