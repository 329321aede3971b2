"""Hard negatives for contrastive training, with exact integer scores by Kronecker-packed products.

For each anchor and each of its nearest rows of the same label, the operator finds rows of other
labels that score almost as high. Scores are inner products of integer vectors. A block of candidates
is packed into wide integers, one per dimension: each candidate's component, biased to be positive, fills
a field of its own. Multiplying such an integer by the anchor's component multiplies all candidates at
once; the fields of the sum over all dimensions are the exact scores.

Anchors are a query set: each block of them meets every block of candidates. A task keeps only the best
few candidates per anchor, so what is shuffled afterwards grows with the anchors, not with the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.storage import stored

CANDIDATES_PER_BLOCK = 4096
# A task compares one block of anchors with one slice of the candidates.
ANCHORS_PER_BLOCK = 128
CANDIDATES_PER_SLICE = 1 << 22
POSITIVES = NEGATIVES = 5
# A negative scores at least this share of the positive's score.
LEAST_PERCENT = 80
# Vectors with a greater squared length take no part: a hundredfold score would leave 64 bits.
MAX_SQUARED_LENGTH = 2.0 ** 55
BLOCK_SCHEMA = "ids binary, labels binary, width int, fields array<binary>"
ANCHOR_SCHEMA = "anchor_ids binary, anchor_labels binary, components array<binary>, limits array<array<long>>"

Best = tuple[np.ndarray, np.ndarray]


def whole_components(vector: str, scale: int) -> Column:
    """The components of a vector column times ``scale``, rounded down to integers.

    Null if the vector is null, has a null or non-finite component or is too long for exact scores.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < 2.0 ** 50 / scale))
    length = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.when(whole, F.when(length < MAX_SQUARED_LENGTH, scaled))


def pack_fields(components: np.ndarray, width: int) -> list[bytes]:
    """One little-endian integer per dimension, with a biased ``width``-byte field per candidate.

    ``components`` has a row per candidate; the bias is half of a field's range.
    """
    bias = 1 << (8 * width - 1)
    return [(column.astype(np.uint64) + np.uint64(bias)).astype(f"<u{width}").tobytes() for column in components.T]


def packed_scores(anchor: list[int], fields: list[int], count: int, width: int) -> np.ndarray:
    """The inner products of ``anchor`` with the ``count`` candidates in ``fields``.

    Every score must fit in a signed field. The biases add up to the same amount in every field; it is
    taken off and one bias put back before unpacking, so that no field borrows from the next.
    """
    bias = 1 << (8 * width - 1)
    ones = int.from_bytes((b"\1" + bytes(width - 1)) * count, "little")
    total = sum(a * packed for a, packed in zip(anchor, fields)) + ones * (bias - bias * sum(anchor[:len(fields)]))
    unpacked = np.frombuffer(total.to_bytes(width * count, "little"), f"<u{width}").astype(np.uint64)
    return (unpacked - np.uint64(bias)).view(np.int64)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = lists.to_pylist()
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def _candidate_blocks(rows: DataFrame, width: int, blocks: int) -> DataFrame:
    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"ids": [table["vec_id"].to_numpy().tobytes()], "labels": [table["label"].to_numpy().tobytes()],
                         "width": pa.array([width], pa.int32()),
                         "fields": pa.array([pack_fields(_matrix(table["components"]), width)], pa.list_(pa.binary()))})

    return rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).applyInArrow(pack, BLOCK_SCHEMA)


def _anchor_blocks(anchors: DataFrame, blocks: int) -> DataFrame:
    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"anchor_ids": [table["vec_id"].to_numpy().tobytes()],
                         "anchor_labels": [table["label"].to_numpy().tobytes()],
                         "components": pa.array([[np.array(c, np.int64).tobytes() for c in table["components"].to_pylist()]],
                                                pa.list_(pa.binary())),
                         "limits": pa.array([table["limits"].to_pylist()], pa.list_(pa.list_(pa.int64())))})

    return anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).applyInArrow(pack, ANCHOR_SCHEMA)


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> Best:
    """The ``count`` highest scores with their ids; ties go to smaller ids."""
    if len(scores) > count:
        near = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def _search(candidates: DataFrame, anchors: DataFrame, count: int,
            choose: Callable[..., Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """The ``count`` best rows for each anchor and limit, as (anchor_id, limit, vec_id, score).

    ``choose(scores, same_label, own, limits)`` gives (limit, mask of allowed candidates) pairs.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], Best] = {}
        for batch in batches:
            for pair in batch.to_pylist():
                ids, labels = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["labels"], np.int64)
                fields = [int.from_bytes(f, "little") for f in pair["fields"]]
                for anchor_id, label, components, limits in zip(
                        np.frombuffer(pair["anchor_ids"], np.int64).tolist(), np.frombuffer(pair["anchor_labels"], np.int64),
                        pair["components"], pair["limits"]):
                    scores = packed_scores(np.frombuffer(components, np.int64).tolist(), fields, len(ids), pair["width"])
                    for limit, allowed in choose(scores, labels == label, ids == anchor_id, limits):
                        if allowed.any():
                            best = _best(scores[allowed], ids[allowed], count)
                            if (anchor_id, limit) in found:
                                best = _best(*(np.concatenate(x) for x in zip(found[anchor_id, limit], best)), count)
                            found[anchor_id, limit] = best
        rows = [(anchor, limit, i, s) for (anchor, limit), (scores, ids) in found.items()
                for i, s in zip(ids.tolist(), scores.tolist())]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 4],
                              ["anchor_id", "limit", "vec_id", "score"])

    # Anchors are the stated query set, so every block of them meets every block of candidates. The hint
    # makes a task of each pair of partitions instead of sending all anchors to every task.
    best = candidates.hint("shuffle_replicate_nl").crossJoin(anchors).mapInArrow(search, "anchor_id long, limit long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _positives(scores, same_label, own, limits):
    yield 0, same_label & ~own


def _negatives(scores, same_label, own, limits):
    for limit in set(limits):
        yield limit, ~same_label & (scores <= limit) & (100 * scores >= LEAST_PERCENT * limit)


def mine_hard_negatives(vectors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives for each anchor and each of its positives, exactly.

    ``vectors`` has vec_id, label, components (array of long, see `whole_components`) and the boolean
    is_anchor; other columns are ignored. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. For each, the result holds up to ``negatives`` rows of other labels,
    highest score first, that score at most as much as the positive and at least LEAST_PERCENT of it.
    Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Anchors
    without positives and positives without such negatives have no rows. Rows with a null in any of the
    four columns take no part. Of rows that share a vec_id, the smallest by label and components takes
    part. Of vectors of unequal lengths, the shorter ones end in zeros.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                 F.col("components").cast("array<long>").alias("components"), "is_anchor")
                  .dropna().groupBy("vec_id").agg(F.min(F.struct("label", "components", "is_anchor")).alias("row"))
                  .select("vec_id", "row.*"), "vectors")
    length = F.aggregate("components", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(length).alias("length")).first()
    # By the Cauchy-Schwarz inequality no score exceeds the greatest squared length.
    width = 4 if (size["length"] or 0) < 2.0 ** 30 else 8
    candidates = (stored(_candidate_blocks(rows, width, size["rows"] // CANDIDATES_PER_BLOCK + 1), "candidates")
                  .repartition(size["rows"] // CANDIDATES_PER_SLICE + 1))
    anchors, anchor_blocks = rows.where("is_anchor").drop("is_anchor"), size["anchors"] // ANCHORS_PER_BLOCK + 1

    def query_set(limits: DataFrame) -> DataFrame:
        return stored(_anchor_blocks(limits, anchor_blocks), "anchors").repartition(anchor_blocks)

    nearest = stored(_search(candidates, query_set(anchors.withColumn("limits", F.array().cast("array<long>"))), positives,
                             _positives)
                     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("limit")), "positives")
    limits = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("limit").alias("limits"))
    return (_search(candidates, query_set(anchors.join(limits, "vec_id")), negatives, _negatives)
            .join(nearest, ["anchor_id", "limit"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    F.col("limit").alias("positive_score"), F.col("score").alias("negative_score")))
