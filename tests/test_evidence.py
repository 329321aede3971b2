"""Evidence queries against their SQL specifications in DuckDB, and the bundle's shape."""

from __future__ import annotations

import pytest

from citypulse.operators import evidence_sql as q
from citypulse.plans import evidence_jobs as jobs
from citypulse.plans.jobs import signal_table
from tests.conftest import assert_rows_match, duck_rows, spark_rows

CASES = [
    (jobs.driver_findings, q.DRIVER_FINDINGS_SQL, ["city_id", "dt", "driver"]),
    (jobs.evidence_gaps, q.EVIDENCE_GAPS_SQL, ["city_id", "dt"]),
    (jobs.relevant_domains, q.RELEVANT_DOMAINS_SQL, ["city_id", "dt", "domain"]),
    (jobs.daily_signal_report, q.DAILY_SIGNAL_REPORT_SQL, ["city_id", "dt"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    assert_rows_match(spark_rows(job(spark, base)), duck_rows(base, sql), keys, rel=1e-7)


def test_bundle_has_one_row_per_triggered_day(spark, sf_small):
    bundle = jobs.evidence_bundle(spark, sf_small)
    rows = spark_rows(bundle)
    triggered = signal_table(spark, sf_small).filter("signal_label in ('drop', 'lift')").count()
    assert len(rows) == triggered
    assert len({(r["city_id"], r["dt"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["signal"]["signal_label"] in ("drop", "lift")
        assert r["sales"]["total_sales"] == r["signal"]["total_sales"]
        assert r["inventory"]["stockout_product_count"] is not None
        assert r["calendar"]["weekday"] is not None
