"""Restated signals on a few panel rows made for the test."""

from __future__ import annotations

import datetime as dt

from citypulse.operators.restatements import restated_signals, sales_by_validity


def test_late_and_corrected_rows(spark):
    def row(day, landed, sales, product=1):
        date = dt.date(2024, 5, day)
        return (0, 1, product, date, sales, landed and dt.datetime(2024, 5, landed, 12))

    rows = [row(d, d + 1, 100.0) for d in range(1, 5)]
    rows += [row(5, 6, 80.0), row(5, 6, 80.0), row(5, 9, 100.0),  # a drop that a later correction takes back
             row(6, 9, 100.0),                                     # nothing had landed in time
             row(7, 8, 95.0), row(7, None, 1.0)]                   # a version without a landing time never counts
    panel = spark.createDataFrame(rows, "city_id long, store_id long, product_id long, dt date, sale_amount double, "
                                        "ingested_at timestamp_ntz")
    got = {r["dt"].day: tuple(r)[2:] for r in restated_signals(sales_by_validity(panel)).collect()}
    assert got[4] == (100.0, 100.0, "neutral", "neutral", False)
    assert got[5] == (80.0, 100.0, "drop", "neutral", True)
    assert got[6] == (None, 100.0, None, "neutral", True)
    assert got[7] == (95.0, 95.0, "neutral", "neutral", False)
    assert restated_signals(sales_by_validity(panel.limit(0))).count() == 0
