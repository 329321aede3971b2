"""Investigations, grounding, generation, the evidence cache and the text jobs without SQL.

Where a job has no SQL specification it is checked against a brute-force version in Python, an
exact round trip, or the invariants its description promises.
"""

from __future__ import annotations

import hashlib
import json
import re
from decimal import Decimal, getcontext

import pytest
from pyspark.sql import functions as F

from citypulse.operators import cache, generation, markdown
from citypulse.plans import investigation_jobs as jobs
from citypulse.plans import record_jobs
from citypulse.plans.jobs import signal_table, stored_facts
from tests.conftest import spark_rows


def test_every_triggered_day_has_one_passing_outcome(spark, sf_small):
    rows = spark_rows(jobs.investigate(spark, sf_small))
    triggered = signal_table(spark, sf_small).filter("signal_label in ('drop', 'lift')").count()
    assert len(rows) == triggered
    assert len({r["run_id"] for r in rows}) == len(rows)
    for r in rows:
        assert r["audit_passed"], (r["run_id"], r["failed_checks"])
        ids = [e["id"] for e in r["evidence"]]
        assert ids == [f"ev_{i:03d}" for i in range(1, len(ids) + 1)]
        assert r["brief"]["confidence"] in ("low", "medium", "high")
        assert r["brief_markdown"].startswith(f"# Root-cause brief: City {r['city_id']}, ")
        assert r["lesson"]["content"].startswith("Lessons:")


def test_brief_fields_follow_findings(spark, sf_small):
    for r in spark_rows(jobs.investigate(spark, sf_small)):
        agreeing = [f for f in r["brief"]["evidence_summary"]]
        assert len(agreeing) == 5 and not any(" nu" in line for line in agreeing)
        n_inf = sum(1 for e in r["evidence"] if e["evidence_type"] == "inference")
        conf = r["brief"]["confidence"]
        assert not (conf == "high" and n_inf < 5) and not (conf == "medium" and n_inf < 2)
        if "weak_causal_link" in r["gaps"]:
            assert "insufficient evidence" in r["brief"]["most_likely_explanation"]


def test_rendered_brief_reads_back(spark, sf_small):
    """The rendered markdown's assessment bullets read back as the brief's values."""
    inv = jobs.investigate(spark, sf_small)
    fields = markdown.extract_fields(inv.select("run_id", "brief_markdown"))
    got = {r["run_id"]: r for r in spark_rows(fields)}
    for r in spark_rows(inv):
        back = got[r["run_id"]]
        assert back["signal_label"] == r["signal_label"]
        assert back["confidence"] == r["brief"]["confidence"]
        assert back["owner_function"] == r["brief"]["owner_function"]
        assert back["urgency"] == r["brief"]["urgency"]


def test_grounding_has_one_text_per_city_day(spark, sf_small):
    rows = spark_rows(jobs.grounding_context(spark, sf_small))
    assert len({(r["city_id"], r["dt"]) for r in rows}) == len(rows)
    assert all(r["context"].startswith("Fleet: ") for r in rows)


def test_generation_reports_errors_per_row(spark):
    # Made-up prompts for the test; the second makes the client fail.
    prompts = spark.createDataFrame([("a", "First sentence. Second one."), ("b", "boom")],
                                    "prompt_id string, prompt string")

    def failing_factory():
        def call(p):
            if p == "boom":
                raise RuntimeError("service unavailable")
            return generation.echo_client()(p)
        return call
    got = {r["prompt_id"]: r for r in spark_rows(generation.generate_text(prompts, failing_factory))}
    assert got["a"]["text"] == "First sentence. Second one." and got["a"]["error"] is None
    assert got["a"]["prompt_hash"] == hashlib.sha256(b"First sentence. Second one.").hexdigest()
    assert got["b"]["text"] is None and "service unavailable" in got["b"]["error"]


def test_cache_computes_only_misses(spark, sf_small):
    answered = spark_rows(jobs.cached_evidence(spark, sf_small))
    memos = spark.read.parquet(f"{sf_small}/analyst_memos.parquet")
    calls = memos.select("round", F.explode("tool_calls").alias("c")).select(
        "round", F.col("c.name").alias("tool_name"),
        cache.canonical_params(F.col("c.arguments")).alias("params"))
    first = {(r["tool_name"], r["params"]) for r in spark_rows(calls.filter("round = 1"))}
    every = {(r["tool_name"], r["params"]) for r in spark_rows(calls)}
    assert {(r["tool_name"], r["params"]) for r in answered} == every
    for r in answered:
        assert r["cache_hit"] == ((r["tool_name"], r["params"]) in first)  # answers without a result are stored too
    assert any(r["cache_hit"] and r["result"] is None for r in answered)


def test_every_tool_answers_from_its_own_operator(spark, sf_small):
    facts = stored_facts(spark, sf_small)
    tools = jobs.evidence_tools(spark, sf_small, facts)
    news = spark.read.parquet(f"{sf_small}/news_events.parquet").select("city_id", "dt").join(facts, ["city_id", "dt"]).first()
    day = {"city_id": news["city_id"], "dt": str(news["dt"])} if news else None
    base = day or {"city_id": facts.first()["city_id"], "dt": str(facts.first()["dt"])}
    calls = [(name, json.dumps(base)) for name in tools]
    # Made-up calls that no stored result answers: another setting, no city, broken JSON.
    odd = [json.dumps(base | {"window": 14}), json.dumps({"city_id": "x", "dt": base["dt"]}), "{broken"]
    df = spark.createDataFrame(calls + [("compare_recent_baseline", a) for a in odd], "tool_name string, arguments string")
    asked = df.select(F.monotonically_increasing_id().cast("string").alias("cache_key"), "tool_name",
                      cache.canonical_params(F.col("arguments")).alias("params"))
    got = spark_rows(cache.tool_results(asked, tools))
    assert len(got) == len(calls) + 3
    answered = {r["tool_name"]: json.loads(r["result"]) for r in got if r["result"]}
    assert len(tools) == 13 and set(tools) - set(answered) <= (set() if day else {"search_external_events"})
    assert all(r["city_id"] == base["city_id"] and r["dt"] == base["dt"] for r in answered.values())
    assert sum(r["result"] is None for r in got) == 3 + len(set(tools) - set(answered))
    baseline = facts.filter((F.col("city_id") == base["city_id"]) & (F.col("dt") < base["dt"])).orderBy(F.desc("dt")).limit(7)
    mean = baseline.agg(F.avg("total_sales")).first()[0]
    assert answered["compare_recent_baseline"].get("baseline") == (pytest.approx(mean) if mean is not None else None)


def test_evidence_quotes_the_figures_of_the_day(spark, sf_small):
    totals = {(r["city_id"], r["dt"]): r["total_sales"] for r in stored_facts(spark, sf_small).collect()}
    for r in spark_rows(jobs.investigate(spark, sf_small)):
        for item in r["evidence"]:
            assert "null" not in item["summary"]
            if item["source"] == "sales":
                quoted = float(re.search(r"total sales ([-0-9.E]+)", item["summary"])[1])
                assert quoted == pytest.approx(totals[r["city_id"], r["dt"]], abs=1e-4)


def _brute_sanitize(text: str) -> str:
    def amount(m):
        getcontext().prec = 100
        value = Decimal(m.group(1).replace(",", ""))
        scale = {"k": 1000, "m": 1000000}.get((m.group(2) or "").lower(), 1)
        out = format(value * scale, "f")
        if "." in out:
            out = out.rstrip("0").rstrip(".")
        return f"{out} sales amount"
    text = re.sub(r"[$¥]\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)(?:([KkMm])\b)?", amount, text)
    return re.sub(r"\b(?:revenue|profit|margin)\b", "sales amount", text, flags=re.IGNORECASE)


def test_sanitize_matches_brute_force(spark, odd_dir):
    got = spark_rows(record_jobs.sanitize_terms(spark, odd_dir))
    src = {r["run_id"]: r["brief"]["most_likely_explanation"] or ""
           for r in spark_rows(record_jobs._current(spark, odd_dir))}
    assert len(got) == len(src)
    for r in got:
        assert r["text"] == _brute_sanitize(src[r["run_id"]]), r["run_id"]


def test_sanitize_edge_cases(spark):
    # Made-up sentences covering amounts, suffixes and money words.
    cases = ["Up $1,200.50 today", "about $2.5K more", "$3M and $4m", "margin of 3 and Profit",
             "$200 more", "¥1,000 spent", "no amounts", "$1,2 odd", "revenue-led",
             "$ 1.2345678", "$" + "9" * 40 + ".5K", "$0.5M", "$\t7,000k rise"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r["o"] for r in df.select(markdown.sanitize(F.col("t")).alias("o")).collect()]
    assert got == [_brute_sanitize(c) for c in cases]


def test_review_outcomes_has_one_row_per_run(spark, sf_small):
    rows = spark_rows(record_jobs.review_outcomes(spark, sf_small))
    current = record_jobs._current(spark, sf_small).count()
    assert len(rows) == current == len({r["run_id"] for r in rows})
    for r in rows:
        assert 0.0 <= r["alignment_score"] <= 1.0
        assert r["alignment_label"] in ("aligned", "partial", "misaligned")
        assert len(r["deterministic_checks"]) == 8


def test_append_records_logs_every_investigation(spark, sf_small):
    counts = {r["table_name"]: r["rows"] for r in spark_rows(jobs.append_records(spark, sf_small))}
    inv = spark_rows(jobs.investigate(spark, sf_small))
    assert counts["outcomes"] == len(inv) == counts["lessons"]
    assert counts["evidence_items"] == sum(len(r["evidence"]) for r in inv)
