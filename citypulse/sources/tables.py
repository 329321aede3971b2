"""Stored tables: staged replacement, keyed upserts and appends on Parquet folders.

A table is a folder of versions. A write never touches the version being read: the new
rows go to a fresh version folder, numbered one above the current one, and only after that
write succeeds is one line naming it appended to the table's pointer log. A write is refused
if another one has finished since it started. Readers take the greatest name in the log, so a job that fails mid-write leaves the previous version
current, nothing is ever deleted or overwritten in place, and a retried task only rewrites
its own files of the new version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POINTER = "_pointers"


def _pointer_path(root: str) -> str:
    return f"{root.rstrip('/')}/{POINTER}"


def read_if_present(read: Callable[[str], DataFrame], path: str) -> DataFrame | None:
    """What ``read`` gives for ``path``, or None if there is no such path yet."""
    try:
        return read(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the table's current version, or None if the table has none yet."""
    log = read_if_present(spark.read.text, _pointer_path(root))
    return None if log is None else log.agg(F.max("value").alias("v")).first()["v"]


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    version = current_version(spark, root)
    return spark.read.parquet(version) if version else None


def replace_table(spark: SparkSession, root: str, df: DataFrame,
                  partition_by: list[str] | None = None, allow_empty: bool = True) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    Without ``allow_empty``, a result without rows is refused and the old version stays.
    """
    return _publish(spark, root, df, current_version(spark, root), partition_by, allow_empty)


def _publish(spark: SparkSession, root: str, df: DataFrame, before: str | None,
             partition_by: list[str] | None = None, allow_empty: bool = True) -> str:
    """Write the version that follows ``before``, which must still be current at the end."""
    number = int(before.rsplit("/v-", 1)[1].split("-")[0]) + 1 if before else 1
    version = f"{root.rstrip('/')}/v-{number:020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    if not allow_empty and spark.read.schema(df.schema).parquet(version).isEmpty():
        raise ValueError(f"no rows to store at {root}")
    if current_version(spark, root) != before:
        raise RuntimeError(f"another job has replaced the table at {root}; run this one again")
    (spark.createDataFrame([(version,)], "path string").coalesce(1)
     .write.mode("append").text(_pointer_path(root)))
    return version


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (all descending)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: list[str],
           order: list[str]) -> DataFrame:
    """Insert or replace rows by ``keys``; where both sides hold a key the row greatest by
    ``order`` wins, so applying a delivery twice, or in any order, gives the same table.

    Returns the table's new current version.
    """
    before = current_version(spark, root)
    existing = spark.read.parquet(before) if before else None
    merged = updates if existing is None else existing.unionByName(updates.select(existing.columns))
    version = _publish(spark, root, latest_by_key(merged, keys, order), before)
    return spark.read.parquet(version)


def append(root: str, rows: DataFrame) -> None:
    """Append rows to an append-only log table under ``root``/data.

    Each append is one job whose output is committed as a whole; earlier files are never
    rewritten.
    """
    rows.write.mode("append").parquet(f"{root.rstrip('/')}/data")


def append_new(spark: SparkSession, root: str, rows: DataFrame, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the log does not hold, so a repeated delivery adds nothing."""
    held = read_if_present(spark.read.parquet, f"{root.rstrip('/')}/data")
    append(root, rows if held is None else rows.join(held.select(*keys).distinct(), keys, "left_anti"))


def _deliveries(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each delivery that a log holds, by batch id."""
    manifest = read_if_present(spark.read.parquet, f"{root.rstrip('/')}/_deliveries")
    return {} if manifest is None else {r["batch_id"]: r["path"] for r in
                                        manifest.groupBy("batch_id").agg(F.min("path").alias("path")).collect()}


def append_delivery(spark: SparkSession, root: str, batch_id: str, rows: DataFrame) -> None:
    """Append all ``rows``, repeated ones too, to the log at ``root`` as the delivery ``batch_id``.

    A delivery that the log holds already adds nothing. Rows count only once the log's manifest names their
    folder, which happens after they are written; a delivery that failed on the way can simply be sent again.
    """
    if batch_id not in _deliveries(spark, root):
        path = f"{root.rstrip('/')}/delivery-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        (spark.createDataFrame([(batch_id, path)], "batch_id string, path string").coalesce(1)
         .write.mode("append").parquet(f"{root.rstrip('/')}/_deliveries"))


def read_deliveries(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of a log, or None if it has none yet."""
    paths = sorted(_deliveries(spark, root).values())
    return spark.read.parquet(*paths) if paths else None
