"""Readers for the run-record tables and their current-row views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.sources.panel import table_path

RECORD_TABLES = ("outcomes", "evidence_items", "analyst_memos", "run_log", "completions",
                 "lessons", "reviews")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table under ``base``."""
    return spark.read.parquet(table_path(base, name))


def latest_per_key(df: DataFrame, keys: list[str], order_col: str,
                   tie_cols: tuple[str, ...] = ()) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col`` (then greatest tie columns)."""
    order = [F.col(order_col).desc()] + [F.col(c).desc() for c in tie_cols]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def current_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per run_id: the one recorded last (re-recorded runs are replaced)."""
    return latest_per_key(outcomes, ["run_id"], "generated_at")


def load_current_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return current_outcomes(read_table(spark, base, "outcomes"))
