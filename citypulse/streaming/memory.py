"""Carry each city's most recent lessons across micro-batches.

Lessons arrive as a stream in creation order. For every lesson the stream gives the run ids of the
city's previous ``limit`` lessons, newest first. Between batches it keeps only the last ``limit`` lessons
of each city. Within a batch a window looks back over a city's lessons row by row, so a first run over
a long history holds no more of them in memory than any other.

Each batch writes its rows and the lessons it leaves behind to folders named by its number and reads
what earlier batches left. A batch that is repeated after a stop therefore rewrites only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.operators.history import top_k
from citypulse.sources.tables import read_if_present

MEMORY_LIMIT = 5
LESSON_STREAM_SCHEMA = ("run_id string, city_id bigint, dt date, memory_type string, topic string, "
                        "content string, signal_label string, created_at timestamp, "
                        "memory_json struct<lessons:array<string>,version:int>, "
                        "influence_score double")
OUTPUT_SCHEMA = "run_id string, city_id bigint, prior_lessons array<string>"
CARRIED_SCHEMA = "city_id bigint, created_at timestamp, run_id string"


def with_prior_lessons(lessons: DataFrame, carried: DataFrame, limit: int = MEMORY_LIMIT) -> DataFrame:
    """(run_id, city_id, prior_lessons) of each lesson; ``carried`` holds earlier lessons of the cities."""
    columns = ["city_id", "created_at", "run_id"]
    rows = carried.select(*columns, F.lit(False).alias("new")).unionByName(lessons.select(*columns, F.lit(True).alias("new")))
    before = Window.partitionBy("city_id").orderBy("created_at", "run_id").rowsBetween(-limit, -1)
    return (rows.withColumn("prior_lessons", F.reverse(F.collect_list("run_id").over(before))).where("new")
            .select("run_id", "city_id", "prior_lessons"))


def process_batch(spark: SparkSession, lessons: DataFrame, batch_id: int, out_root: str, limit: int = MEMORY_LIMIT) -> None:
    """Write one micro-batch's lessons with their prior ones, and the newest lessons of every city."""
    root = out_root.rstrip("/")
    states = read_if_present(spark.read.schema(f"{CARRIED_SCHEMA}, batch_id bigint").parquet, f"{root}/carried")
    last = None if states is None else states.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    carried = (spark.createDataFrame([], CARRIED_SCHEMA) if last is None
               else states.where(F.col("batch_id") == last).drop("batch_id"))
    with_prior_lessons(lessons, carried, limit).write.mode("overwrite").parquet(f"{root}/lessons/batch_id={batch_id}")
    newest = top_k(carried.unionByName(lessons.select(*carried.columns)), ["city_id"],
                   [F.desc("created_at"), F.desc("run_id")], limit).drop("rank")
    newest.write.mode("overwrite").parquet(f"{root}/carried/batch_id={batch_id}")


def start_memory_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                        limit: int = MEMORY_LIMIT, files_per_batch: int | None = None,
                        available_now: bool = True):
    """Start the stream over lesson files in ``landing``; each micro-batch's rows are written
    under ``out_root`` in a folder of their own, so a retried batch rewrites only itself."""
    reader = spark.readStream.schema(LESSON_STREAM_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, out_root, limit)

    writer = reader.parquet(landing).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_memory(spark: SparkSession, out_root: str) -> DataFrame:
    """All rows the memory stream has written."""
    return spark.read.schema(OUTPUT_SCHEMA + ", batch_id bigint").parquet(f"{out_root.rstrip('/')}/lessons").drop("batch_id")
