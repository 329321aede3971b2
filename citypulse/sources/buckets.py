"""Keyed tables stored in buckets, several of which can change in one commit.

A change writes only the buckets it touches, each to a new folder. A commit log says which folder holds
each bucket of each table. A commit appends one file to that log, after all its folders are written, so
readers see all tables change together or not at all. Folders that no bucket needs any more stay until
their owner removes them; `BucketStore.unused_folders` lists them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.sources.tables import read_if_present

BUCKET = "__bucket"
LOG_SCHEMA = "tag string, number long, table string, bucket string, path string"


def with_replaced(held: DataFrame | None, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``held`` with the rows that share ``keys`` with ``rows`` replaced by these, and new ones added."""
    if held is None:
        return rows
    return held.join(rows.select(*keys), keys, "left_anti").unionByName(rows.select(*held.columns))


class BucketStore:
    """The tables under ``root``. One job at a time may write; any number may read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_if_present(self.spark.read.schema(LOG_SCHEMA).parquet, f"{self.root}/_commits")

    def _all_folders(self) -> dict[str, dict[str, str]]:
        """The folder of each bucket, by table."""
        log, found = self._log(), {}
        if log is not None:
            for r in log.groupBy("table", "bucket").agg(F.max_by("path", "number").alias("path")).collect():
                found.setdefault(r["table"], {})[r["bucket"]] = r["path"]
        return found

    def _folders(self, table: str) -> dict[str, str]:
        """The folder of each of a table's buckets."""
        return self._all_folders().get(table, {})

    def _read(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*sorted(folders)) if folders else None

    def read(self, table: str) -> DataFrame | None:
        """All rows of a table, or None if it has none yet."""
        return self._read(list(self._folders(table).values()))

    def commit(self, tag: str, changes: dict[str, tuple[DataFrame, list[str]]], keys: list[str], bucket: str) -> None:
        """Replace or insert rows by ``keys`` in several tables at once.

        ``changes`` gives each table's rows and the buckets they fall in, as the SQL expression ``bucket``
        names them. A commit whose ``tag`` the log holds already changes nothing, so it can be repeated.
        The tables are written at the same time, since each is a small job.
        """
        log = self._log()
        if log is not None and not log.where(F.col("tag") == tag).isEmpty():
            return
        number = 1 if log is None else log.agg(F.max("number")).first()[0] + 1
        held_in = self._all_folders()

        def write(table: str, rows: DataFrame, buckets: list[str]) -> list[tuple]:
            folders, path = held_in.get(table, {}), f"{self.root}/{table}/{number:08d}-{uuid.uuid4().hex[:8]}"
            held = self._read([folders[b] for b in buckets if b in folders])
            (with_replaced(held, rows, keys).withColumn(BUCKET, F.expr(bucket).cast("string"))
             .repartition(BUCKET).write.partitionBy(BUCKET).parquet(path))
            return [(tag, number, table, b, f"{path}/{BUCKET}={b}") for b in buckets]

        with ThreadPoolExecutor(max(1, len(changes))) as pool:
            jobs = [pool.submit(inheritable_thread_target(self.spark)(write), table, *change) for table, change in changes.items()]
            entries = [entry for job in jobs for entry in job.result()]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def unused_folders(self) -> list[str]:
        """The folders that newer ones have replaced; safe to remove once no reader of an older state is left."""
        log = self._log()
        if log is None:
            return []
        newest = log.groupBy("table", "bucket").agg(F.max("number").alias("newest"))
        return [r["path"] for r in log.join(newest, ["table", "bucket"]).where("number < newest").select("path").collect()]
