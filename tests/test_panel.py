"""Current panel rows: hourly arrays come through de-duplication unchanged, and rows stay narrow on the way."""

from __future__ import annotations

from datetime import datetime

import pytest

from citypulse.plans import intraday_jobs, jobs
from citypulse.sources.panel import PANEL_SCHEMA, current_rows
from tests.test_plans import plan_text

STATUSES = [[0, 1] * 12, [None] + [1] * 23, [None] * 24, [300] + [0] * 23, [-129, 1], [], None]


def test_stock_status_is_unchanged_by_deduplication(spark):
    rows = []
    for product, status in enumerate(STATUSES):
        row = dict.fromkeys(PANEL_SCHEMA.names) | {"city_id": 1, "store_id": 1, "product_id": product, "dt": "2024-01-01"}
        rows += [row | {"hours_stock_status": [9], "ingested_at": datetime(2024, 1, 2)},
                 row | {"hours_stock_status": status, "ingested_at": datetime(2024, 1, 3)}]
    found = current_rows(spark.createDataFrame(rows, PANEL_SCHEMA))
    assert found.schema["hours_stock_status"].dataType == PANEL_SCHEMA["hours_stock_status"].dataType
    assert {r["product_id"]: r["hours_stock_status"] for r in found.collect()} == dict(enumerate(STATUSES))


@pytest.mark.parametrize("job", [jobs.expand_hours, intraday_jobs.intraday_profile,
                                 intraday_jobs.intraday_zscores], ids=lambda j: j.__name__)
def test_stock_flags_are_sorted_as_bytes(spark, sf_small, job):
    scanned = plan_text(job(spark, sf_small), "simple").split("WindowGroupLimit")[-1]
    assert "as array<tinyint>" in scanned


def test_context_stores_no_hourly_arrays(spark, sf_small, monkeypatch):
    kept = []
    monkeypatch.setattr(jobs, "materialize", lambda df: kept.append(df.columns) or df)
    jobs.calendar_weather_context(spark, sf_small)
    assert kept and not [c for c in kept[0] if c.startswith("hourly")]
