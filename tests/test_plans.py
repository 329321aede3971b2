"""Physical plan checks: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from citypulse.plans import (evidence_jobs, intraday_jobs, jobs, profile_jobs, record_jobs)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    jobs.sales_facts, jobs.inventory_facts, jobs.calendar_facts, jobs.expected_sales,
    jobs.build_signals, jobs.forecast_signals, jobs.sales_context, jobs.period_changes,
    profile_jobs.fleet_summary, profile_jobs.weekday_pattern, profile_jobs.city_quantiles,
    profile_jobs.signal_heatmap, profile_jobs.trigger_rates, profile_jobs.driver_correlations,
    profile_jobs.segment_features, profile_jobs.approx_store_sales_quantiles,
    intraday_jobs.intraday_profile, intraday_jobs.intraday_shift, intraday_jobs.intraday_zscores,
    intraday_jobs.residual_signals, evidence_jobs.driver_findings, evidence_jobs.relevant_domains,
    record_jobs.audit_score, record_jobs.run_usage, record_jobs.memory_as_of,
    record_jobs.recent_activity, record_jobs.evidence_ledger, record_jobs.numeric_faithfulness,
    record_jobs.extract_fields, record_jobs.split_sections, record_jobs.sanitize_terms,
    record_jobs.parse_responses, record_jobs.attach_external_events, record_jobs.top_weaknesses,
]


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairing(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIR_NODES if n in plan]


def test_panel_scan_is_pruned_and_filtered(spark, sf_small):
    plan = plan_text(jobs.expected_sales(spark, sf_small))
    scans = [blk for blk in plan.split("\n\n") if "Scan parquet" in blk and "store_panel" in blk]
    assert scans
    for blk in scans:
        schema = next(line for line in blk.splitlines() if line.startswith("ReadSchema"))
        assert "hours_sale" not in schema and "avg_humidity" not in schema
        assert "PushedFilters: [In(city_id" in blk or "PushedFilters: [IsNotNull(city_id), In(city_id" in blk


def test_duplicates_collapse_before_the_shuffle(spark, sf_small):
    plan = plan_text(jobs.sales_facts(spark, sf_small), "simple")
    lines = plan.splitlines()
    partial = [i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln and "Partial" in ln]
    exchange = [i for i, ln in enumerate(lines)
                if "Exchange hashpartitioning(store_id" in ln]
    assert partial and exchange and min(exchange) < max(partial)


def test_fact_aggregation_shuffles_city_days_only(spark, sf_small):
    """The wide aggregation is never keyed by store: only the narrow store count is."""
    plan = plan_text(jobs.sales_facts(spark, sf_small), "simple")
    for ln in plan.splitlines():
        if "HashAggregate(keys=[city_id" in ln and "store_id" in ln.split("functions")[0]:
            assert "sum(" not in ln


@pytest.mark.parametrize("job", [jobs.expected_sales, jobs.calendar_facts, jobs.inventory_facts,
                                 profile_jobs.trigger_rates, profile_jobs.holiday_calendar],
                         ids=lambda j: j.__name__)
def test_panel_is_scanned_and_deduplicated_once(spark, sf_small, job):
    """The store count, which these jobs do not use, leaves no second scan behind."""
    plan = plan_text(job(spark, sf_small), "simple")
    assert plan.count("store_panel") == 1
    assert plan.count("Exchange hashpartitioning(store_id") == 1


@pytest.mark.parametrize("job", [evidence_jobs.driver_findings, evidence_jobs.relevant_domains,
                                 profile_jobs.city_quantiles, record_jobs.memory_as_of,
                                 jobs.calendar_weather_context], ids=lambda j: j.__name__)
def test_jobs_with_several_branches_start_from_stored_rows(spark, sf_small, job):
    assert "store_panel" not in plan_text(job(spark, sf_small), "simple")
