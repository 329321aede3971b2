"""From items that share keys to clusters of items whose word sets really overlap.

Used where some filter has given each item a few keys such that similar items share one.
Every pair that shares a key and may be similar is settled exactly, without writing out all
pairs of a large group:

1. Each item is compared with one hub only: the best connected item of the key groups it is most
   often in, which is close to the original that the others were copied from. This joins the bulk of
   each group of near copies, in linear time.
2. Members outside a group's main cluster are compared with one more member of it. This too is
   linear, and links some of those that were only too far from the hub.
   For short texts, which form families of their own, each is also compared with a few cousins.
3. What is left are pairs in different clusters that share a key. Only members outside a
   group's main cluster are paired with the rest, and the join itself drops pairs whose size
   or parity sketch rules the overlap out. Under a key that many items share, short sets meet
   only where part of their sketches is equal, so a common phrase does not pair all its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.components import connected_components
from citypulse.llm.hashing import SKETCH_LONGS, jaccard_at_least, sketch_distance
from citypulse.llm.storage import stored

PERCENT = 80
SKETCH = [f"s{k}" for k in range(SKETCH_LONGS)]
INFO_SCHEMA = "item long, size long, " + ", ".join(f"{c} long" for c in SKETCH)
# Keys with at most this many items pair all of them.
FEW = 50


def shared_keys(keyed: DataFrame) -> DataFrame:
    """The (key, item) rows whose key at least two items have, with the number of rows of that key.

    One shuffle by key; groups are streamed and spill to disk, whatever their size.
    """
    group = Window.partitionBy("key")
    return (keyed.select("key", "item", F.min("item").over(group).alias("low"),
                         F.max("item").over(group).alias("high"), F.count("*").over(group).alias("rows"))
            .where("low < high").select("key", "item", "rows").distinct())


def cluster(shared: DataFrame, info: DataFrame, sets_of: Callable[[DataFrame], DataFrame],
            percent: int = PERCENT, families: bool = False) -> tuple[DataFrame, DataFrame]:
    """Links between items that share a key and ``percent`` of their union, and components.

    ``shared`` is what `shared_keys` gives; ``info`` has size, parity sketch and, for large sets,
    ``wide``, a longer sketch, per item; if it has ``second``, a sketch of one long by other bits of the hashes,
    this too is compared before pairs in different clusters are counted;
    ``sets_of`` takes a table of items and returns (item, members), the sorted set as bytes.
    ``families`` suits short texts, where many copies are closer to each other than to the hub of their
    group: these are first compared with a few items that agree with them in half of the sketch.
    Returns (a, b) links that span each cluster, and (item, component) for linked items.
    """
    shared = stored(shared, "shared-keys")
    degrees = shared.groupBy("item").agg(F.sum("rows").alias("degree"))
    centres = (shared.join(degrees, "item").groupBy("key")
               .agg(F.max_by("item", F.struct("degree", "item")).alias("hub")))
    hubs = _most_frequent(shared.join(centres, "key").where("item != hub").select("item", "hub"))
    stars = _may_overlap(hubs, info, percent)
    near = _verified(_sketched(stars, info, percent), sets_of, percent)
    bridges = _may_overlap(_to_main(_mixed(shared, connected_components(near))), info, percent)
    near = stored(near.union(_verified(_sketched(bridges, info, percent), sets_of, percent)), "similar-links")
    if families:
        cousins = _may_overlap(_to_cousins(_mixed(shared, connected_components(near)), info), info, percent)
        near = stored(near.union(_verified(_sketched(cousins, info, percent), sets_of, percent)), "similar-links")
    others = across(_mixed(shared, connected_components(near)), info.drop("wide"), percent)
    rest = _verified(_sketched(others, info, percent), sets_of, percent)
    links = stored(near.union(rest), "similar-links")
    return links, connected_components(links).withColumnRenamed("node", "item")


def _differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH), F.lit(0))


def _overlap_possible(a: str, b: str, percent: int) -> Column:
    """False only if sizes or sketches prove that the two sets share less than ``percent``.

    Sets that share p percent of their union differ in at most (100 - p) / (100 + p) of their
    summed sizes, and their sketches in no more bits than that.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    return ((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            & ((100 + percent) * _differing_bits(a, b) <= (100 - percent) * (size_a + size_b)))


def _may_overlap(pairs: DataFrame, info: DataFrame, percent: int) -> DataFrame:
    left, right = info.alias("x"), info.alias("y")
    return (pairs.join(left, F.col("a") == F.col("x.item")).join(right, F.col("b") == F.col("y.item"))
            .where(_overlap_possible("x", "y", percent)).select("a", "b"))


def _sketched(pairs: DataFrame, info: DataFrame, percent: int) -> DataFrame:
    """The pairs that the long sketches of large sets do not rule out either."""
    wide = info.select("item", "size", "wide").where("wide IS NOT NULL")
    rows = (pairs.join(wide.toDF("a", "size_a", "wide_a"), "a", "left").join(wide.toDF("b", "size_b", "wide_b"), "b", "left")
            .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "wide_a", "wide_b"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [sizes is None or (100 + percent) * sketch_distance(x, y) <= (100 - percent) * sizes
                    for sizes, x, y in zip(*(batch[c].to_pylist() for c in ("sizes", "wide_a", "wide_b")))]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return rows.mapInArrow(keep, "a long, b long")


def _mixed(shared: DataFrame, found: DataFrame) -> DataFrame:
    """(key, item, component, parts, items, main) rows of the keys that several components share.

    ``parts`` counts these components, ``items`` the key's items, and ``main`` is the component with the most of them.
    """
    rows = (shared.select("key", "item").join(found.withColumnRenamed("node", "item"), "item", "left")
            .select("key", "item", F.coalesce("component", "item").alias("component")))
    parts = rows.groupBy("key", "component").count()
    mixed = (parts.groupBy("key").agg(F.count("*").alias("parts"), F.sum("count").alias("items"),
                                      F.max_by("component", F.struct("count", "component")).alias("main"))
             .where("parts > 1"))
    return stored(rows.join(mixed, "key"), "mixed-keys")


def _to_main(mixed: DataFrame) -> DataFrame:
    """A pair for each item outside a key's main component with a member of one it shares most keys with."""
    ends = mixed.where("component = main").groupBy("key").agg(F.min("item").alias("hub"))
    return _most_frequent(mixed.where("component != main").join(ends, "key").select("item", "hub"))


def _to_cousins(mixed: DataFrame, info: DataFrame) -> DataFrame:
    """Pairs of each item with items of its size in other components that equal it in half of the sketch.

    Similar short sets differ in a few bits only, so some two quarters of their sketches are equal. Under each
    key, the smallest item with this size and these two quarters stands for all that have them: a family gives
    at most six pairs an item and key, one for each choice of two quarters, not the square of its size.
    """
    step = len(SKETCH) // 4
    quarters = [SKETCH[k:k + step] for k in range(0, len(SKETCH), step)]
    halves = F.array(*(F.xxhash64("key", "size", F.lit(k), *x, *y) for k, (x, y) in enumerate(combinations(quarters, 2))))
    rows = (mixed.where("parts > 2").join(info, "item").select("item", "component", F.explode(halves).alias("half")))
    first = rows.groupBy("half").agg(F.min(F.struct("item", "component")).alias("first"))
    return (rows.join(first, "half").where("component != first.component")
            .select(F.col("item").alias("a"), F.col("first.item").alias("b")).distinct())


def _most_frequent(hubs: DataFrame) -> DataFrame:
    """One (a, b) pair per item: the item and the hub it occurs with most often."""
    return (hubs.groupBy("item", "hub").count().groupBy("item")
            .agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")).toDF("a", "b"))


def cells(rows: DataFrame, percent: int) -> DataFrame:
    """The rows with the cells in which they meet others: similar sets under one key share a cell.

    Similar sets differ in at most D bits of their sketches, so of D + 1 parts of these one at least is equal.
    D follows from the larger size; a set takes part with the ``level`` D + 1 of every size that a similar larger one
    can have, and ``own`` is that of its own size. Sets too large for their sketch, and keys with few items, have one
    cell for each key.
    """
    whole = len(SKETCH) + 1

    def level(size: Column) -> Column:
        parts = F.floor(2 * (100 - percent) * size / (100 + percent) + 1e-9) + 1
        return F.when(F.col("items") <= FEW, whole).otherwise(F.least(parts, F.lit(whole))).cast("int")

    found = F.when(F.col("level") == whole, F.array(F.xxhash64("key")))
    for parts in range(1, whole):
        split = [[c for k, c in enumerate(SKETCH) if k * parts // len(SKETCH) == part] for part in range(parts)]
        found = found.when(F.col("level") == parts,
                           F.array(*(F.xxhash64("key", F.lit(parts), F.lit(k), *longs) for k, longs in enumerate(split))))
    size = F.col("size")
    return (rows.withColumn("own", level(size)).withColumn("level", F.explode(F.sequence("own", level(100 * size / percent))))
            .withColumn("cell", F.explode(found)).drop("items"))


def across(mixed: DataFrame, info: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components that share a key and may still overlap."""
    open_rows = cells(stored(mixed.drop("parts").join(info, "item"), "open-rows"), percent)
    x, y = open_rows.where("component != main").alias("x"), open_rows.alias("y")
    possible = _overlap_possible("x", "y", percent)
    if "second" in info.columns:
        possible &= ((100 + percent) * F.bit_count(F.col("x.second").bitwiseXOR(F.col("y.second")))
                     <= (100 - percent) * (F.col("x.size") + F.col("y.size")))
    pairs = x.join(y, (F.col("x.cell") == F.col("y.cell")) & (F.col("x.key") == F.col("y.key"))
                   & (F.col("x.level") == F.greatest("x.own", "y.own"))
                   & (F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.main")) | (F.col("x.item") < F.col("y.item"))) & possible)
    return pairs.select(F.col("x.item").alias("a"), F.col("y.item").alias("b")).distinct()


def _verified(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` of their union, counted exactly."""
    pairs = stored(pairs, "pairs")
    items = pairs.select(F.col("a").alias("item")).union(pairs.select("b")).distinct()
    sets = stored(sets_of(items), "sets")
    rows = (pairs.join(sets.select(F.col("item").alias("a"), F.col("members").alias("left")), "a")
            .join(sets.select(F.col("item").alias("b"), F.col("members").alias("right")), "b")
            .select("a", "b", "left", "right"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs_of = zip(batch["left"], batch["right"])
            good = [jaccard_at_least(np.frombuffer(x.as_buffer(), np.uint64),
                                     np.frombuffer(y.as_buffer(), np.uint64), percent) for x, y in pairs_of]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return stored(rows.mapInArrow(keep, "a long, b long").distinct(), "links")
