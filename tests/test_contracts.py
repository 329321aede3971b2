"""Hourly shifts, record validation and markdown fields on planted rows; panel loads and delivery logs."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from citypulse.operators import audits, intraday, markdown, validation
from citypulse.plans import table_jobs
from citypulse.sources import tables
from citypulse.sources.records import read_table
from tests.conftest import spark_rows


def test_shares_are_of_the_days_total_sales(spark):
    days = [(1, dt.date(2024, 5, k), total, [float(h == k) * 3 + 1 for h in range(24)]) for k, total in ((1, 54.0), (2, 0.0), (3, 30.0))]
    facts = spark.createDataFrame(days, "city_id long, dt date, total_sales double, hourly_sales array<double>")
    got = {(r.dt.day, r["rank"]): (r.hour, r.share_pct, r.baseline_pct, r.delta_pct) for r in intraday.intraday_shift(facts, 3).collect()}
    assert got[1, 1] == (1, 7.41, 0.0, 7.41) and got[1, 2] == (0, 1.85, 0.0, 1.85)
    assert got[2, 1] == (1, 0.0, 7.41, -7.41)
    assert got[3, 1] == (3, 13.33, 0.93, 12.41)  # 13.333 less 0.926 is 12.407


def test_markdown_fields_skip_blank_lines(spark):
    text = "# T\n- headline:  \r\n- Headline: Sales fell \n- headline: later\ntext - urgency: high\n- urgency: low"
    row = markdown.extract_fields(spark.createDataFrame([("r", text)], "run_id string, brief_markdown string")).first()
    assert (row.headline, row.urgency, row.confidence, row.owner_function) == ("Sales fell", "low", "medium", None)


def test_validation_names_the_field_of_each_break(spark, sf_small):
    outcomes, evidence, reviews = (read_table(spark, sf_small, t).limit(1) for t in ("outcomes", "evidence_items", "reviews"))

    def broken(df, run, **values):
        for name, value in values.items():
            outer, _, inner = name.partition("__")
            new = F.lit(value).cast("string")
            df = df.withColumn(outer, F.col(outer).withField(inner, new) if inner else new)
        return df.withColumn("run_id", F.lit(run))

    good = dict(signal_label="drop", confidence="low", status="partial", brief__confidence="high", brief__urgency="medium", brief__headline="")
    good |= {f"brief__{f}": "" for f in validation.BRIEF_TEXTS}
    breaks = [("signal_label", "Drop"), ("confidence", None), ("status", "done"), ("brief__confidence", " low"), ("brief__urgency", None),
              *((f"brief__{f}", None) for f in validation.BRIEF_TEXTS)]
    runs = broken(outcomes, "ok", **good)
    for field, value in breaks:
        runs = runs.unionByName(broken(outcomes, field, **good | {field: value}))
    items = [("ok", "e1", "memory"), ("ok", "e2", "statistical"), ("twice", "e1", "external"), ("twice", "e1", "external"), ("type", "e1", "guess")]
    evidence = spark.createDataFrame(items, "run_id string, id string, evidence_type string")
    marks = broken(reviews, "ok", alignment_label=None).unionByName(broken(reviews, "bad", alignment_label="Aligned"))
    got = {tuple(r) for r in validation.validate_records(runs.unionByName(runs), evidence, marks).collect()}
    assert got == {("outcomes", field, field.replace("__", ".")) for field, _ in breaks} | {
        ("evidence_items", "twice/e1", "id"), ("evidence_items", "type/e1", "evidence_type"), ("reviews", "bad", "alignment_label")}


@pytest.mark.parametrize("pattern, text, found", [
    *((audits.CURRENCY_WORDING, t, True) for t in ("lost $ 5", "in USD.", "Revenue was 7", "margin of $x", "profit : 3")),
    *((audits.CURRENCY_WORDING, t, False) for t in ("Revenue fell", "usda", "$ five", "profit of many")),
    *((audits.SCOPE_WORDING, t, True) for t in ("product availability", "SKU #12", "sku id x", "store 5", "store #5", "store_5", "store-5",
                                                "store level root cause", "product level caused")),
    *((audits.SCOPE_WORDING, t, False) for t in ("product-level", "store traffic", "restore 5", "store level sales", "products fell"))])
def test_audit_wording(spark, pattern, text, found):
    assert spark.range(1).select(F.lit(text).rlike(pattern)).first()[0] is found


def _deliveries(rows):
    """Plain count of each day's new, corrected, repeated and rejected rows, and the current versions."""
    days, versions = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for r in rows:
        try:
            good = len(r["dt"] or "") == 10 and dt.datetime.strptime(r["dt"], "%Y-%m-%d") and 0 <= r["city_id"] < 18
        except ValueError:
            good = False
        if good:
            versions[r["store_id"], r["product_id"], r["dt"]][r["ingested_at"]] += 1
        else:
            days[r["ingested_at"].date()]["rejected"] += 1
    for found in versions.values():
        for at, n in found.items():
            days[at.date()]["new" if at == min(found) else "corrected"] += 1
            days[at.date()]["repeated"] += n - 1
    return days, {(*key, max(found)) for key, found in versions.items()}


def test_load_panel_accounts_for_every_row(spark, odd_dir, tmp_path):
    rows = spark_rows(spark.read.parquet(f"{odd_dir}/store_panel.parquet"))
    days, current = _deliveries(rows)
    for _ in range(2):
        got = table_jobs.load_panel_table(spark, f"{odd_dir}/store_panel.parquet", str(tmp_path))
        assert {r.delivered_on: (r.new_rows, r.corrected_rows, r.repeated_rows, r.rejected_rows) for r in got.collect()} == {
            day: tuple(n[k] for k in ("new", "corrected", "repeated", "rejected")) for day, n in days.items()}
        assert got.where("delivered_rows != new_rows + corrected_rows + repeated_rows + rejected_rows").isEmpty()
    stored = table_jobs.read_stored_panel(spark, str(tmp_path))
    held = [(r.store_id, r.product_id, r.dt, r.ingested_at) for r in stored.select("store_id", "product_id", "dt", "ingested_at").collect()]
    assert set(held) == current and len(held) == len(current)
    assert not any(math.isnan(r.discount) for r in stored.where("discount IS NOT NULL").select("discount").collect())
    assert set(stored.columns) == set(spark.read.parquet(f"{odd_dir}/store_panel.parquet").columns)


def test_refused_panels_leave_the_stored_one(spark, sf_small, tmp_path):
    panel, root = spark.read.parquet(f"{sf_small}/store_panel.parquet").limit(50), str(tmp_path / "stored")
    panel.write.parquet(str(tmp_path / "good"))
    panel.withColumn("city_id", F.lit(19).cast("long")).write.parquet(str(tmp_path / "strays"))
    panel.drop("discount").write.parquet(str(tmp_path / "narrow"))
    table_jobs.load_panel_table(spark, str(tmp_path / "good"), root)
    before = table_jobs.read_stored_panel(spark, root).count()
    for name, reason in (("strays", "no row in the cities"), ("narrow", "discount")):
        with pytest.raises(ValueError, match=reason):
            table_jobs.load_panel_table(spark, str(tmp_path / name), root)
    assert table_jobs.read_stored_panel(spark, root).count() == before > 0


def test_run_logs_hold_each_delivery_once(spark, odd_dir):
    got = {(r.log_name, r.city_id): (r.stored_rows, r.newest_at) for r in table_jobs.append_run_logs(spark, odd_dir).collect()}
    want = {}
    for name, (log, at) in table_jobs.RUN_LOGS.items():
        for r in read_table(spark, odd_dir, name).groupBy("city_id").agg(F.count("*").alias("n"), F.max(at).cast("timestamp").alias("at")).collect():
            want[log, r.city_id] = (r.n, r["at"])
    assert got == want


def test_a_failed_delivery_is_completed_later(spark, tmp_path, monkeypatch):
    rows, root = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, text string"), str(tmp_path)
    assert tables.read_deliveries(spark, root) is None
    create = type(spark).createDataFrame

    def fail(*_, **__):
        raise OSError("lost before the manifest was written")

    monkeypatch.setattr(type(spark), "createDataFrame", fail)
    with pytest.raises(OSError):
        tables.append_delivery(spark, root, "one", rows)
    monkeypatch.setattr(type(spark), "createDataFrame", create)
    assert tables.read_deliveries(spark, root) is None
    for batch in ("one", "one", "two"):
        tables.append_delivery(spark, root, batch, rows)
    assert sorted(map(str, tables.read_deliveries(spark, root).collect())) == sorted(map(str, rows.union(rows).collect()))
