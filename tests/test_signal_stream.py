"""The signal stream folds a micro-batch of panel rows into its tables."""

from __future__ import annotations

import datetime as dt

from citypulse.sources.panel import PANEL_SCHEMA, current_rows, scoped_rows
from citypulse.streaming import signals


def _row(product, day, sales=1.0, city=1):
    values = {"city_id": city, "store_id": 1, "product_id": product, "dt": day, "sale_amount": sales, "hours_sale": [sales] + [0.0] * 23,
              "stock_hour6_22_cnt": 0, "hours_stock_status": [0] * 24, "discount": 1.0, "holiday_flag": 0, "activity_flag": 0,
              "ingested_at": dt.datetime(2024, 5, 9)}
    return tuple(values.get(name) for name in PANEL_SCHEMA.names)


def test_a_batch_is_read_once_and_bad_dates_are_quarantined(spark, tmp_path):
    # Made-up rows; two have malformed dates on purpose.
    rows = [_row(1, "2024-05-01", 2.0), _row(2, "2024-05-01", 3.0), _row(1, "2024-05-02", 4.0), _row(1, "2024-05-03", 9.0, city=99),
            _row(3, "2024/05/01"), _row(4, None)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    holidays = spark.createDataFrame([], "holiday_id long, holiday_name string, start_date date, end_date date")
    store = signals.SignalStore(spark, str(tmp_path))
    signals.process_batch(spark, spark.createDataFrame(rows, PANEL_SCHEMA).mapInArrow(counted, PANEL_SCHEMA), 0, store, holidays, "build")
    assert read.value == len(rows)
    bad = spark.read.parquet(f"{store.quarantine}/batch_id=0")
    assert bad.columns == PANEL_SCHEMA.names and {r["product_id"]: r["dt"] for r in bad.collect()} == {3: "2024/05/01", 4: None}
    found = {str(r["dt"]): r["total_sales"] for r in signals.read_signals(spark, str(tmp_path)).collect()}
    assert found == {"2024-05-01": 5.0, "2024-05-02": 4.0}


def test_parsed_dates_are_taken_as_they_are(spark):
    panel = spark.createDataFrame([_row(1, "2024-05-01"), _row(2, None)], PANEL_SCHEMA)
    dated = panel.withColumn("dt", panel.dt.cast("date"))
    for rows in (scoped_rows, current_rows):
        assert "RLIKE" not in rows(dated)._jdf.queryExecution().optimizedPlan().toString()
        assert rows(dated).collect() == rows(panel).collect()
