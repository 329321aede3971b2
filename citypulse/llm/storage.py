"""Reading input tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.session import job_folder


# Rows of a few numbers each that may be sent to every task, some tens of MB.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without recomputing ``df``.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored, and marked for broadcast if it has at most BROADCAST_ROWS rows.

    For narrow tables that are joined to a table of texts: while they are small, the texts need no
    shuffle. Beyond that size Spark joins them in a shuffle.
    """
    kept = stored(df, name)
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept
