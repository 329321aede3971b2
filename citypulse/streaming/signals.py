"""Keep city-day facts and signals current as panel files land.

Each micro-batch:

1. writes its raw rows, keyed by batch id, into a raw store partitioned by date, in one pass over
   the landed files; rows with a malformed date have no date there, count nowhere and are copied to a
   quarantine table. Rewriting a batch's own folders makes a retried batch idempotent;
2. recomputes the facts of the city-days the batch touched from every stored raw row of
   those days (latest delivery wins, so repeats and corrections never count twice);
3. recomputes expected sales and signals for the touched cities from their earliest
   touched date onward, because a changed day moves the baselines of the next 7 rows and
   the next 4 same-weekday rows;
4. stores the six fact tables and the signals in one commit, which rewrites only the weeks it touches.

The streaming checkpoint records which files were consumed; after a stop the query resumes
from it, and the final tables equal the batch build over all rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.operators import baselines, calendar, facts, signals
from citypulse.session import materialize
from citypulse.sources.buckets import BucketStore, with_replaced
from citypulse.sources.panel import DEFAULT_CITIES, PANEL_SCHEMA, current_rows, scoped_rows, strict_date

# Raw store rows carry the batch id and the parsed date as partition columns.
RAW_STORE_SCHEMA = T.StructType(PANEL_SCHEMA.fields + [T.StructField("batch_id", T.LongType()),
                                                        T.StructField("day", T.DateType())])

STREAM_SIGNAL_COLUMNS = ["city_id", "dt", "total_sales", "expected_sales", "deviation_pct",
                         "signal_label", "priority_score"]


KEY = ["city_id", "dt"]
# Tables are stored by week, named by its Monday.
WEEK = "trunc(dt, 'week')"


def _weeks(days: list[dt.date]) -> list[str]:
    return sorted({str(day - dt.timedelta(days=day.weekday())) for day in days})


class SignalStore:
    """The raw store, quarantine, fact tables and signals table under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw"
        self.quarantine = f"{self.root}/quarantine"
        self.tables = BucketStore(spark, f"{self.root}/tables")


def fact_tables(wide: DataFrame, holidays: DataFrame) -> dict[str, DataFrame]:
    """The six fact tables of these city-days."""
    return {"sales": facts.sales_facts(wide), "inventory": facts.inventory_facts(wide), "pricing": facts.pricing_facts(wide),
            "promotions": facts.promotion_facts(wide), "calendar": calendar.calendar_facts(wide, holidays),
            "weather": facts.weather_facts(wide)}


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: SignalStore,
                  holidays: DataFrame, build_version: str, cities=DEFAULT_CITIES) -> None:
    """Fold one micro-batch of raw panel rows into the facts and signals tables."""
    # Gathered by day, so that a batch adds few files to each day however many tasks read it.
    (batch.withColumn("day", strict_date(F.col("dt"))).hint("rebalance", F.col("day"))
     .write.mode("overwrite").partitionBy("day").parquet(f"{store.raw}/batch_id={batch_id}"))
    written = spark.read.schema(RAW_STORE_SCHEMA).parquet(f"{store.raw}/batch_id={batch_id}")
    (written.where(F.col("day").isNull()).select(*PANEL_SCHEMA.names)
     .write.mode("overwrite").parquet(f"{store.quarantine}/batch_id={batch_id}"))

    keys = (written.where(F.col("day").isNotNull() & F.col("city_id").isin(list(cities)))
            .select("city_id", F.col("day").alias("dt")).distinct().cache())
    # The touched city-days are bounded by the calendar and the city list.
    touched = keys.collect()
    if not touched:
        keys.unpersist()
        return
    days = sorted({r["dt"] for r in touched})
    city_ids = sorted({r["city_id"] for r in touched})
    raw = (spark.read.schema(RAW_STORE_SCHEMA).parquet(store.raw)
           .filter(F.col("day").isin(days))
           .join(F.broadcast(keys.withColumnRenamed("dt", "day")), ["city_id", "day"], "left_semi")
           .withColumn("dt", F.col("day")).drop("day", "batch_id"))
    fresh = materialize(facts.city_day_facts(current_rows(raw, cities), scoped_rows(raw, cities)))
    keys.unpersist()

    first_day, weeks = min(days), _weeks(days)
    daily = with_replaced(_daily(store), facts.daily_sales(fresh), KEY).where(F.col("city_id").isin(city_ids))
    later = materialize(signals.build_signals(baselines.expected_sales(daily), holidays, build_version)
                        .filter(F.col("dt") >= F.lit(first_day)))
    signal_weeks = _weeks([r["dt"] for r in later.select("dt").distinct().collect()])
    changes = {name: (rows, weeks) for name, rows in fact_tables(fresh, holidays).items()}
    store.tables.commit(f"batch-{batch_id}", changes | {"signals": (later, signal_weeks)}, KEY, WEEK)


def _daily(store: SignalStore) -> DataFrame | None:
    sales = store.tables.read("sales")
    return None if sales is None else facts.daily_sales(sales)


def start_signal_stream(spark: SparkSession, landing: str, holidays: DataFrame, store_root: str,
                        checkpoint: str, build_version: str = "build-0001",
                        files_per_batch: int | None = None, available_now: bool = True,
                        cities=DEFAULT_CITIES):
    """Start the stream over Parquet panel files landing in ``landing``.

    With ``available_now`` the query consumes every file present and stops; otherwise it
    keeps running. Returns the ``StreamingQuery``.
    """
    store = SignalStore(spark, store_root)
    reader = spark.readStream.schema(PANEL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    held = holidays.cache()

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, store, held, build_version, cities)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_signals(spark: SparkSession, store_root: str) -> DataFrame:
    """The signals table kept by the stream."""
    return SignalStore(spark, store_root).tables.read("signals").select(*STREAM_SIGNAL_COLUMNS)


def read_facts(spark: SparkSession, store_root: str) -> DataFrame:
    """The six fact tables kept by the stream, side by side."""
    store = SignalStore(spark, store_root)
    names = ("sales", "inventory", "pricing", "promotions", "calendar", "weather")
    return reduce(lambda left, right: left.join(right, KEY), (store.tables.read(name) for name in names))


def _differs(kind: T.DataType, a: Column, b: Column) -> Column:
    """Whether two values differ by more than the order of a sum can explain."""
    if isinstance(kind, T.DoubleType):
        return ~F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(a)), a.isNull() & b.isNull())
    if isinstance(kind, T.ArrayType):
        return (~F.size(a).eqNullSafe(F.size(b))) | F.coalesce(F.exists(
            F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: _differs(kind.elementType, x["a"], x["b"])), F.lit(False))
    return ~a.eqNullSafe(b)


def compare_with_batch(spark: SparkSession, store_root: str, wide: DataFrame, holidays: DataFrame) -> DataFrame:
    """(table_name, differing_rows): each fact table of the stream against the batch facts ``wide``.

    A city-day that only one of the two has counts as differing.
    """
    store, found = SignalStore(spark, store_root), []
    for name, batch in fact_tables(wide, holidays).items():
        both = store.tables.read(name).withColumn("held", F.lit(True)).alias("a").join(
            batch.withColumn("held", F.lit(True)).alias("b"), KEY, "full")
        differs = [_differs(f.dataType, F.col(f"a.{f.name}"), F.col(f"b.{f.name}")) for f in batch.schema if f.name not in KEY]
        missing = F.col("a.held").isNull() | F.col("b.held").isNull()
        found.append(both.agg(F.count_if(reduce(Column.__or__, differs, missing)).alias("differing_rows"))
                     .select(F.lit(name).alias("table_name"), "differing_rows"))
    return reduce(DataFrame.unionByName, found)
