"""Jobs that write tables: the build, upserts, purges, exports and quarantines.

Library functions here take their input and output locations as arguments. The entry
points at the end take ``(spark, base)``, read the stored tables under ``base`` and write
under a fresh folder in the cluster's shared checkpoint location.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import baselines, calendar, facts, validation
from citypulse.session import job_folder
from citypulse.sources import tables
from citypulse.sources.panel import (DEFAULT_CITIES, current_rows, normalize_missing, read_panel, scoped_rows,
                                     sort_deliveries, strict_date, table_path)
from citypulse.sources.records import RECORD_TABLES, read_table

FACT_TABLES = ("sales", "inventory", "pricing", "promotions", "calendar", "weather", "goals")
BUILD_COLUMNS = ["city_id", "dt", "total_sales", "store_count", "product_count",
                 "active_product_count", "expected_sales", "goal_method", "recent_7d_avg_sales",
                 "same_weekday_4w_avg_sales"]


@dataclass
class BuildReport:
    """Where a build wrote its tables and how many rows each holds."""
    tables: dict[str, str]
    row_counts: dict[str, int]
    health: dict[str, int] = field(default_factory=dict)
    coverage: dict = field(default_factory=dict)


def build_city_day_tables(spark: SparkSession, panel_path: str, holidays_path: str,
                          out_root: str, cities=DEFAULT_CITIES,
                          expected_days: int = validation.EXPECTED_DAYS) -> BuildReport:
    """Read, validate and roll up the raw panel, then write the seven city-day tables.

    The panel is read with its declared schema; one that lacks columns or has no valid row in
    ``cities`` is refused. Rows with malformed dates are written to a
    quarantine table. The six fact domains come from one aggregation, which is written
    once; the seven tables are then projections of that small stored result, so the raw
    panel is scanned for the roll-up only once. Row counts come from the written tables.
    """
    panel = read_panel(spark, panel_path)
    health = validation.panel_health(panel).first().asDict()
    quarantine = f"{out_root}/quarantine_bad_dates"
    tables.replace_table(spark, quarantine,
                         panel.filter(strict_date(F.col("dt")).isNull()))
    wide_root = f"{out_root}/city_day_facts"
    wide_version = tables.replace_table(spark, wide_root,
                                        facts.city_day_facts(current_rows(panel, cities),
                                                             scoped_rows(panel, cities)),
                                        allow_empty=False)
    wide = spark.read.parquet(wide_version)
    coverage = validation.validate_coverage(wide, expected_days).first().asDict()
    holidays = spark.read.parquet(holidays_path)
    goals = baselines.expected_sales(facts.daily_sales(wide))
    projections = {
        "sales": facts.sales_facts(wide),
        "inventory": facts.inventory_facts(wide),
        "pricing": facts.pricing_facts(wide),
        "promotions": facts.promotion_facts(wide),
        "calendar": calendar.calendar_facts(wide, holidays),
        "weather": facts.weather_facts(wide),
        "goals": goals.select("city_id", "dt", "expected_sales", "goal_method",
                              "recent_7d_avg_sales", "same_weekday_4w_avg_sales"),
    }
    written, counts = {}, {}
    for name, df in projections.items():
        written[name] = tables.replace_table(spark, f"{out_root}/{name}", df)
        counts[name] = spark.read.parquet(written[name]).count()
    return BuildReport(written, counts, health, coverage)


def load_panel_table(spark: SparkSession, panel_path: str, root: str, cities=DEFAULT_CITIES) -> DataFrame:
    """Store every delivered panel row under ``root`` by its state and account for each day's delivery.

    The partition ``state=current`` is the current panel, ``superseded`` its history and ``rejected`` the
    quarantine. A panel that lacks a column or has no row in ``cities`` is refused, and what was stored stays.
    The rows of a delivery day are counted from the stored table, of which only three narrow columns are read.
    """
    panel = read_panel(spark, panel_path)
    if panel.where(F.col("city_id").isin(list(cities))).isEmpty():
        raise ValueError(f"panel has no row in the cities {min(cities)} to {max(cities)}")
    stored = spark.read.parquet(tables.replace_table(
        spark, root, normalize_missing(sort_deliveries(panel, cities)), partition_by=["state"]))
    return stored.groupBy(F.to_date("ingested_at").alias("delivered_on")).agg(
        F.count("*").alias("delivered_rows"),
        *(F.count_if(F.col("arrival") == kind).alias(f"{kind}_rows") for kind in ("new", "corrected", "repeated", "rejected")))


def read_stored_panel(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows of a panel stored by `load_panel_table`, or None if there is none yet."""
    stored = tables.read_current(spark, root)
    return None if stored is None else stored.where("state = 'current'").drop("state", "arrival")


def read_build(spark: SparkSession, report: BuildReport) -> DataFrame:
    """City-day facts with expected sales, read back from the tables a build wrote."""
    sales = spark.read.parquet(report.tables["sales"])
    goals = spark.read.parquet(report.tables["goals"])
    return sales.join(goals, ["city_id", "dt"]).select(*BUILD_COLUMNS)


def purge_city_tables(spark: SparkSession, sources: dict[str, str], city: int,
                      out_root: str) -> DataFrame:
    """Rewrite each table without one city's rows and count what each table lost.

    Counts are taken with an observation during the write itself, so every table is read
    once. Rows whose city_id is null are kept.
    """
    results = []
    for name, path in sources.items():
        df = spark.read.parquet(path)
        obs = Observation(f"purge_{name}")
        is_city = F.col("city_id").eqNullSafe(F.lit(city))
        watched = df.observe(obs, F.count(F.when(is_city, 1)).alias("deleted"),
                             F.count(F.lit(1)).alias("rows"))
        tables.replace_table(spark, f"{out_root}/{name}", watched.filter(~is_city))
        m = obs.get
        results.append((name, int(m["deleted"]), int(m["rows"]) - int(m["deleted"])))
    return spark.createDataFrame(results, "table_name string, deleted_rows bigint, "
                                          "remaining_rows bigint")


def run_log_lines(run_log: DataFrame) -> DataFrame:
    """Each event as one JSON object: dt as YYYY-MM-DD, ts as ISO 8601 in UTC."""
    obj = F.struct(
        "run_id", "city_id", F.date_format("dt", "yyyy-MM-dd").alias("dt"), "seq",
        F.date_format(F.col("ts").cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("ts"),
        "actor_type", "actor_name", "action", "source", "details")
    return run_log.select("run_id", F.to_json(obj).alias("line"))


def export_jsonl(run_log: DataFrame, out_path: str) -> None:
    """Write the event log as JSON-lines text files."""
    run_log_lines(run_log).select("line").write.mode("errorifexists").text(out_path)


# ---- entry points ------------------------------------------------------------------------

def build_city_day_facts(spark, base):
    report = build_city_day_tables(spark, table_path(base, "store_panel"),
                                   table_path(base, "holiday_ranges"),
                                   job_folder(spark, "build"))
    return read_build(spark, report)


def load_panel(spark, base):
    """Load the panel into a fresh table and report each day's delivery."""
    return load_panel_table(spark, table_path(base, "store_panel"), job_folder(spark, "panel"))


# The log each record table is appended to, and the column that tells a record's time.
RUN_LOGS = {"run_log": ("events", "ts"), "completions": ("completions", "ts"),
            "news_events": ("external_events", "created_at"), "reviews": ("reviews", "created_at")}


def append_run_logs(spark, base, batch_id: str = "delivery-0001"):
    """Append one delivery of run records to its logs, twice: the second time adds nothing.

    Returns what each log then holds per city.
    """
    root = job_folder(spark, "run_logs")
    for _ in range(2):
        for name, (log, _) in RUN_LOGS.items():
            tables.append_delivery(spark, f"{root}/{log}", batch_id, read_table(spark, base, name))
    held = [tables.read_deliveries(spark, f"{root}/{log}").groupBy(F.lit(log).alias("log_name"), "city_id").agg(
        F.count("*").alias("stored_rows"), F.max(at).cast("timestamp").alias("newest_at")) for log, at in RUN_LOGS.values()]
    return reduce(DataFrame.unionByName, held)


def upsert_forecast(spark, base):
    """Apply the forecast deliveries, then apply them again: the second pass changes nothing."""
    root = job_folder(spark, "forecast")
    feed = read_table(spark, base, "forecast_feed").select(
        "city_id", "dt", "forecast_sales", F.col("submitted_at").cast("timestamp").alias("submitted_at"))
    tables.upsert(spark, root, feed, ["city_id", "dt"], ["submitted_at"])
    return tables.upsert(spark, root, feed, ["city_id", "dt"], ["submitted_at"])


UPSERT_OUTCOME_COLUMNS = ["run_id", "city_id", "dt", "signal_label", "confidence", "headline",
                          "status", "round_count", "generated_at"]


def upsert_outcomes(spark, base):
    root = job_folder(spark, "outcomes")
    rows = read_table(spark, base, "outcomes")
    tables.upsert(spark, root, rows, ["run_id"], ["generated_at"])
    table = tables.upsert(spark, root, rows, ["run_id"], ["generated_at"])
    return table.select(*UPSERT_OUTCOME_COLUMNS).withColumn(
        "generated_at", F.col("generated_at").cast("timestamp"))


def purge_city(spark, base, city: int = 0):
    sources = {name: table_path(base, name) for name in RECORD_TABLES}
    return purge_city_tables(spark, sources, city, job_folder(spark, "purge"))


def export_run_log_jsonl(spark, base):
    out = job_folder(spark, "run_log_jsonl")
    export_jsonl(read_table(spark, base, "run_log"), out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.run_id").alias("run_id"),
                        F.col("value").alias("line"))


def validate_panel(spark, base):
    """Flag bad raw rows, write them to a quarantine table and return the written report."""
    report = validation.validate_panel(read_panel(spark, table_path(base, "store_panel")))
    version = tables.replace_table(spark, job_folder(spark, "panel_quarantine"), report)
    return spark.read.parquet(version)


def validate_coverage(spark, base, expected_days: int = validation.EXPECTED_DAYS):
    """Date coverage of the panel; repeated deliveries add no dates, so they may stay in."""
    panel = read_panel(spark, table_path(base, "store_panel"))
    return validation.validate_coverage(scoped_rows(panel), expected_days)


def validate_records(spark, base):
    report = validation.validate_records(read_table(spark, base, "outcomes"),
                                         read_table(spark, base, "evidence_items"),
                                         read_table(spark, base, "reviews"))
    version = tables.replace_table(spark, job_folder(spark, "record_quarantine"), report)
    return spark.read.parquet(version)
