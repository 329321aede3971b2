"""Near copies among whole documents: an exact Jaccard join on parity sketches.

A document's set is its distinct five-word shingles. Its shingles are dealt into the parts of
a sketch, each part being the XOR of the hashes that fall into it. A shingle that only one of
two documents has changes one part at most. So two documents that are similar enough agree on
all but a known number of parts, D, and by the pigeonhole principle they share a value among
the first D + 1 parts of each in a common order. These values are the join keys. Sketches
differ in length by size band; a document near a band's lower end also gets keys for the band
below, since its partners may lie there. No similar pair is missed. See ``similarity`` for how
pairs that share a key are settled without listing all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.hashing import firsts_of_runs, long_sketch, mix, parity_sketch, set_hash, shingle_set, word_hashes
from citypulse.llm.similarity import INFO_SCHEMA, PERCENT, SKETCH, cluster, shared_keys
from citypulse.llm.storage import sent_if_small, stored


def band_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The join keys of one set: similar sets share at least one."""
    size = len(shingles)
    band = size.bit_length() - 1
    largest = 100 * size // percent
    keys = [_first_parts(shingles, band, _differing(size + largest, percent))]
    below = (1 << band) - 1
    if below and 100 * below >= percent * size:
        keys.append(_first_parts(shingles, band - 1, _differing(size + below, percent)))
    return np.concatenate(keys)


def _differing(sizes: int, percent: int) -> int:
    """The most members that lie in one set only, for similar sets of these summed sizes."""
    return (100 - percent) * sizes // (100 + percent)


def _first_parts(shingles: np.ndarray, band: int, differing: int) -> np.ndarray:
    """The first ``differing`` + 1 parts of the band's sketch: filled ones by value, then empty ones."""
    parts = (4 << band) if band < 5 else (3 << band) // 4
    salt = np.uint64((band + 1) * 0xA0761D6478BD642F % 2**64)
    spread = mix(shingles ^ salt)
    part = (spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    order = np.argsort(part.astype(np.uint16 if parts <= 1 << 16 else np.uint64), kind="stable")
    part = part[order]
    starts = firsts_of_runs(part)
    filled, values = part[starts], np.bitwise_xor.reduceat(spread[order], starts)
    keys = mix(values + mix(filled + salt))
    wanted = differing + 1
    if wanted < len(keys):
        return np.partition(keys, wanted)[:wanted]
    empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), filled)
    return np.concatenate([keys, np.sort(mix(mix(empty + salt)))[:wanted - len(keys)]])


def _profiles(documents: DataFrame, percent: int) -> DataFrame:
    """Per document its set's size, hash and sketch, and keys for the first of each set in a task."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, items, sizes, sketches, wide, keys = [], [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shingles = shingle_set(word_hashes((text.as_py() or "").encode().lower()))
                item = set_hash(shingles) if len(shingles) else None
                ids.append(doc_id)
                items.append(item)
                sizes.append(len(shingles))
                sketches.append(parity_sketch(shingles))
                wide.append(long_sketch(shingles))
                keys.append(None if item is None or item in seen
                            else band_keys(shingles, percent).view(np.int64))
                seen.add(item)
            columns = [pa.array(ids, pa.int64()), pa.array(items, pa.int64()), pa.array(sizes, pa.int64())]
            columns += [pa.array(c) for c in np.array(sketches, np.int64).reshape(-1, len(SKETCH)).T]
            yield pa.record_batch([*columns, pa.array(wide, pa.binary()), pa.array(keys, pa.list_(pa.int64())), batch["version"]],
                                  ["doc_id", "item", "size", *SKETCH, "wide", "keys", "version"])

    return stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
                  .mapInArrow(profile, f"doc_id long, {INFO_SCHEMA}, wide binary, keys array<long>, version long"), "profiles")


def near_copies(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles share ``percent`` of their union.

    Returns one row per input row: doc_id, n_shingles and component_id (the smallest doc_id
    reachable by links, its own included).

    Words are runs of anything but ASCII white space, compared with A-Z lower-cased. Fewer
    than five words count as one shingle. A null, empty or blank text has no shingles and is
    linked with nothing. Documents with equal sets are linked by definition. A row without a
    doc_id gets the component of its set, or null if it has no set. Columns other than doc_id
    and text are ignored.
    """
    profiles = _profiles(documents, percent)
    info = (profiles.where("item IS NOT NULL").groupBy("item")
            .agg(F.min("doc_id").alias("first_doc"), F.min("version").alias("version"), F.first("size").alias("size"),
                 *(F.first(c).alias(c) for c in [*SKETCH, "wide"])))
    info = stored(info, "distinct-sets")
    keyed = profiles.where("keys IS NOT NULL").select(F.explode("keys").alias("key"), "item")

    def sets_of(items: DataFrame) -> DataFrame:
        wanted = sent_if_small(items.join(info.select("item", "first_doc", "version"), "item"), "wanted-sets")
        texts = documents.select(F.col("doc_id").cast("long").alias("first_doc"), "text")
        found = texts.join(wanted, "first_doc").select("item", "text")
        # sets that only rows without a doc_id have are fetched by a hash of the text
        nameless = (texts.where("first_doc IS NULL").select(F.xxhash64("text").alias("version"), "text")
                    .join(wanted.where("first_doc IS NULL"), "version").select("item", "text").dropDuplicates(["item"]))
        return found.union(nameless).mapInArrow(_members, "item long, members binary")

    _, groups = cluster(shared_keys(keyed), info.select("item", "size", *SKETCH, "wide"), sets_of, percent)
    placed = info.select("item", "first_doc").join(groups, "item", "left")
    placed = placed.withColumn("component", F.coalesce("component", "item"))
    firsts = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    placed = placed.join(firsts, "component").select("item", "component_id")
    return profiles.select("doc_id", "item", "size").join(placed, "item", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text that is the one asked for; other texts may share its doc_id."""
    for batch in batches:
        sets = [shingle_set(word_hashes((t.as_py() or "").encode().lower())) for t in batch["text"]]
        right = [set_hash(s) == item for s, item in zip(sets, batch["item"].to_pylist())]
        yield pa.record_batch([batch["item"], pa.array([s.tobytes() for s in sets], pa.binary())],
                              ["item", "members"]).filter(pa.array(right, pa.bool_()))


def one_per_group(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies of an earlier one: each group keeps its smallest doc_id.

    Rows without a doc_id are kept, as are rows whose text has no words. Rows that repeat the
    kept doc_id are all kept. Columns are those of ``documents``.
    """
    spare = sent_if_small(near_copies(documents, percent).where("doc_id != component_id").select("doc_id").distinct(),
                          "near-copies")
    return documents.join(spare, "doc_id", "left_anti").select(*documents.columns)
