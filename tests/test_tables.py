"""Table-writing jobs: their results against SQL specification, and the write guarantees."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from citypulse.plans import table_jobs as jobs
from citypulse.plans import table_sql as q
from citypulse.plans.jobs import signal_table, write_signals
from citypulse.session import job_folder
from citypulse.sources import tables
from citypulse.sources.panel import read_panel
from tests.conftest import assert_rows_match, duck_rows, spark_rows

CASES = [
    (jobs.build_city_day_facts, q.BUILD_CITY_DAY_FACTS_SQL, ["city_id", "dt"]),
    (jobs.upsert_forecast, q.UPSERT_FORECAST_SQL, ["city_id", "dt"]),
    (jobs.upsert_outcomes, q.UPSERT_OUTCOMES_SQL, ["run_id"]),
    (jobs.purge_city, q.PURGE_CITY_SQL, ["table_name"]),
    (jobs.validate_coverage, q.VALIDATE_COVERAGE_SQL, []),
    (jobs.validate_records, q.VALIDATE_RECORDS_SQL, ["table_name", "record", "rule"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    assert_rows_match(spark_rows(job(spark, base)), duck_rows(base, sql), keys)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_validate_panel_lists_every_bad_row(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = sorted((r["store_id"], r["product_id"], r["dt"], str(r["ingested_at"]), tuple(r["problems"]))
                 for r in spark_rows(jobs.validate_panel(spark, base)))
    want = sorted((r["store_id"], r["product_id"], r["dt"], str(r["ingested_at"]), tuple(r["problems"]))
                  for r in duck_rows(base, q.VALIDATE_PANEL_SQL))
    assert got == want


def test_export_round_trips(spark, odd_dir):
    """Parsing each exported line gives back the row's values."""
    rows = spark_rows(jobs.export_run_log_jsonl(spark, odd_dir))
    src = spark_rows(spark.read.parquet(f"{odd_dir}/run_log.parquet"))
    assert len(rows) == len(src)

    def as_key(d):
        return repr((d["run_id"], d["city_id"], str(d["dt"]), d.get("seq"), d["action"],
                     d["details"]))
    back = sorted(as_key(json.loads(r["line"])) for r in rows)
    want = sorted(repr((r["run_id"], r["city_id"], r["dt"].isoformat(), r["seq"], r["action"],
                        r["details"])) for r in src)
    assert back == want


def test_upsert_is_idempotent_and_order_free(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/forecast_feed.parquet")
    first, second = feed.filter(F.col("city_id") % 2 == 0), feed.filter(F.col("city_id") % 2 == 1)
    a, b = job_folder(spark, "t-upsert-a"), job_folder(spark, "t-upsert-b")
    tables.upsert(spark, a, first, ["city_id", "dt"], ["submitted_at"])
    tables.upsert(spark, a, second, ["city_id", "dt"], ["submitted_at"])
    tables.upsert(spark, a, second, ["city_id", "dt"], ["submitted_at"])
    tables.upsert(spark, b, feed, ["city_id", "dt"], ["submitted_at"])
    ra = sorted(map(str, spark_rows(tables.read_current(spark, a))))
    rb = sorted(map(str, spark_rows(tables.read_current(spark, b))))
    assert ra == rb


def test_panel_without_a_required_column_is_refused(spark, sf_small):
    path = job_folder(spark, "t-panel")
    spark.read.parquet(f"{sf_small}/store_panel.parquet").drop("discount", "hours_sale").write.parquet(path)
    with pytest.raises(ValueError, match="hours_sale.*discount"):
        read_panel(spark, path)


def test_build_refuses_a_panel_without_rows_in_scope(spark, sf_small):
    with pytest.raises(ValueError, match="no rows"):
        jobs.build_city_day_tables(spark, f"{sf_small}/store_panel.parquet", f"{sf_small}/holiday_ranges.parquet",
                                   job_folder(spark, "t-build"), cities=(-5,))


def test_signals_table_is_replaced_as_a_whole(spark, sf_small):
    root = job_folder(spark, "t-signals")
    rows = signal_table(spark, sf_small)
    write_signals(spark, rows, root)
    write_signals(spark, rows.filter("city_id = 4"), root)
    assert {r["city_id"] for r in spark_rows(tables.read_current(spark, root))} == {4}
    with pytest.raises(ValueError, match="no rows"):
        write_signals(spark, rows.filter("city_id = -5"), root)
    assert not tables.read_current(spark, root).isEmpty()


def test_a_write_is_refused_if_the_table_has_moved_on(spark):
    root = job_folder(spark, "t-moved")
    before = tables.current_version(spark, root)
    tables.replace_table(spark, root, spark.range(3))
    with pytest.raises(RuntimeError, match="another job"):
        tables._publish(spark, root, spark.range(9), before)
    tables.replace_table(spark, root, spark.range(5))
    assert tables.read_current(spark, root).count() == 5


def test_repeated_append_adds_nothing(spark):
    root = job_folder(spark, "t-log")
    for rows in (spark.range(3), spark.range(3), spark.range(5)):
        tables.append_new(spark, root, rows, ["id"])
    assert sorted(r["id"] for r in spark.read.parquet(f"{root}/data").collect()) == [0, 1, 2, 3, 4]
