"""Numeric column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Added to the half in ``round_half_up`` so that decimal ties survive floating noise.
TIE_NUDGE = 1e-9


def round_half_up(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals with ties going up: ``floor(x * 10^n + 0.5 + e) / 10^n``.

    One formula in doubles keeps every engine in agreement; built-in ``round`` differs
    between engines at ties. ``e`` (1e-9 of the last kept digit) makes a value that is a
    decimal tie up to summation-order noise round up in every engine.
    """
    scale = float(10 ** places)
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c * F.lit(scale) + F.lit(0.5 + TIE_NUDGE)) / F.lit(scale)


def pct_change(actual: Column, base: Column) -> Column:
    """``(actual - base) / base * 100`` in that order, null unless ``base > 0``.

    Subtracting first keeps 90 against 100 at exactly -10.
    """
    return F.when(base > 0, (actual - base) / base * F.lit(100.0))


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.nanvl(col, F.lit(None).cast("double"))


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows 1..n over the whole DataFrame in ``order``, without one-task windows.

    The rows are range-partitioned and sorted by Spark; each partition numbers its own rows
    and adds the count of rows in all earlier partitions. Only one count per partition
    passes through a single task. The sorted rows are checkpointed to the shared checkpoint
    folder first, so both uses see the same partitioning even if a task is re-run.
    ``order`` should make rows unique for a repeatable numbering.
    """
    from citypulse.session import materialize

    part = "__part"
    local = "__local"
    ordered = materialize(df.orderBy(*order).withColumn(part, F.spark_partition_id()))
    numbered = ordered.withColumn(
        local, F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    counts = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        part,
        (F.sum("__n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    return (numbered.join(F.broadcast(offsets), part)
            .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(local)).cast("int"))
            .drop(part, local, "__offset"))
