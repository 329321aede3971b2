"""Passages that other documents hold already, word for word or nearly so.

Copied passages often begin and end within a line, so paragraphs are not taken as written: each
text is cut into short ones where the hash of a word pair is the lowest around. That depends on the
nearby words only, so a copied passage is cut alike in every document. Equal paragraphs are found by
their hash. Near copies are found by MinHash: a band is the lowest of the paragraph's five-word
shingles under one hash function, and paragraphs that share a band are compared exactly. Clusters of
paragraphs are the components of these links; the smallest doc_id of a cluster keeps its paragraph.
A passage seldom ends at a cut, so each run of repeated paragraphs is then extended word by word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.hashing import SHINGLE_WORDS, mix, parity_sketch, shingle_set, window_hashes, word_hashes
from citypulse.llm.similarity import INFO_SCHEMA, PERCENT, SKETCH, cluster, shared_keys
from citypulse.llm.storage import sent_if_small, stored

REACH = 6
MIN_WORDS = 16
RECALL = 0.99
_WORD = re.compile(r"[^ \t-\r]+")


def bands_for(percent: int, recall: float) -> int:
    """The fewest bands of one MinHash each that find this share of pairs at the threshold."""
    return math.ceil(math.log(1 - recall) / math.log(1 - percent / 100) - 1e-9)


def cuts(words: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Where paragraphs start, with the number of words at the end.

    A cut lies before a word pair whose hash is lower than those of the ``reach`` pairs on its left
    and not higher than those on its right, so paragraphs have more than ``reach`` words.
    """
    if len(words) <= 2 * reach + 1:
        return np.array([0, len(words)])
    pairs = window_hashes(words, 2)
    padded = np.concatenate([np.zeros(reach, np.uint64), pairs, np.zeros(reach, np.uint64)])
    lowest = np.ones(len(pairs), bool)
    for k in range(1, reach + 1):
        lowest &= pairs < padded[reach - k:len(padded) - reach - k]
        lowest &= pairs <= padded[reach + k:len(padded) - reach + k]
    return np.concatenate([[0], np.flatnonzero(lowest), [len(words)]])


def _paragraphs(documents: DataFrame, bands: int) -> DataFrame:
    """Every paragraph with at least one shingle: its place, content hash and bands.

    Copies of a paragraph have equal bands, which only the first one in each batch of texts carries.
    """
    salts = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, columns = [], []
            for row, text in enumerate(batch["text"]):
                words = word_hashes(text.as_py().encode().lower())
                if len(words) < SHINGLE_WORDS:
                    continue
                edges = cuts(words)
                edges = edges[:-1][np.diff(edges) >= SHINGLE_WORDS], edges[1:][np.diff(edges) >= SHINGLE_WORDS]
                if not len(edges[0]):
                    continue
                shingles = window_hashes(words, SHINGLE_WORDS)
                # ranges of shingles that lie wholly inside each paragraph, for reduceat
                ranges = np.stack([edges[0], edges[1] - SHINGLE_WORDS + 1], 1).ravel()
                ends = np.append(shingles, np.uint64(0))
                content = mix(np.add.reduceat(mix(ends + np.uint64(7)), ranges)[::2] + (edges[1] - edges[0]).astype(np.uint64))
                lows = [np.minimum.reduceat(mix(ends ^ salt), ranges)[::2] + salt for salt in salts]
                docs.append(np.full(len(edges[0]), row))
                columns.append(np.stack([edges[0].astype(np.uint64), edges[1].astype(np.uint64), content, *lows]))
            if docs:
                rows, values = np.concatenate(docs), np.concatenate(columns, 1).view(np.int64)
                copy = np.ones(len(rows), bool)
                copy[np.unique(values[2], return_index=True)[1]] = False
                yield pa.record_batch([batch["doc_id"].take(pa.array(rows)), batch["version"].take(pa.array(rows)),
                                       *(pa.array(v) for v in values[:3]), *(pa.array(v, mask=copy) for v in values[3:])], names)

    names = ["doc_id", "version", "start", "end", "item", *(f"band{k}" for k in range(bands))]
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    return stored(texts.mapInArrow(cut, ", ".join(f"{n} long" for n in names)), "paragraphs")


def _sets(documents: DataFrame, paragraphs: DataFrame, items: DataFrame) -> DataFrame:
    """Shingle set, size and sketch of each of these items, read from one document that has it."""
    place = F.struct("doc_id", "version", "start", "end")
    wanted = (paragraphs.join(sent_if_small(items, "paragraphs-to-compare"), "item").groupBy("item").agg(F.min(place).alias("place"))
              .groupBy("place.doc_id", "place.version")
              .agg(F.collect_list(F.struct("place.start", "place.end", "item")).alias("places")))
    wanted = sent_if_small(wanted, "texts-to-compare")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sets = [], []
            for text, places in zip(batch["text"], batch["places"].to_pylist()):
                words = word_hashes(text.as_py().encode().lower())
                found += [p["item"] for p in places]
                sets += [shingle_set(words[p["start"]:p["end"]]) for p in places]
            sketches = np.array([parity_sketch(s) for s in sets], np.int64).reshape(-1, len(SKETCH)).T
            second = np.array([parity_sketch(mix(s), 1) for s in sets], np.int64).ravel()
            yield pa.record_batch([pa.array(found, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                   *(pa.array(c) for c in sketches), pa.array(second),
                                   pa.array([s.tobytes() for s in sets], pa.binary())],
                                  ["item", "size", *SKETCH, "second", "members"])

    return stored(texts.join(wanted, ["doc_id", "version"]).select("text", "places")
                  .mapInArrow(read, f"{INFO_SCHEMA}, second long, members binary").dropDuplicates(["item"]), "paragraph-sets")


def _surroundings(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The words before (nearest first) and after each of these paragraphs, to just beyond the next cut.

    A copy cannot go on further: the next paragraph would be cut alike and be part of the run.
    """
    wanted = sent_if_small(places.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("places")),
                           "texts-around")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = [], []
            for row, (text, spans) in enumerate(zip(batch["text"], batch["places"].to_pylist())):
                words = word_hashes(text.as_py().encode().lower())
                edges = cuts(words)
                for start, end in (s.values() for s in spans):
                    low = edges[max(0, np.searchsorted(edges, start) - 1)] - REACH - 2
                    high = edges[min(len(edges) - 1, np.searchsorted(edges, end) + 1)] + REACH + 2
                    rows.append(row)
                    values.append((start, end, words[max(0, low):start][::-1].tobytes(), words[end:high].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            at = pa.array(rows, pa.int64())
            yield pa.record_batch([batch["doc_id"].take(at), batch["version"].take(at),
                                   *(pa.array(c, k) for c, k in zip(list(zip(*values)) or [[]] * 4, kinds))],
                                  ["doc_id", "version", "start", "end", "before", "after"])

    return stored(texts.join(wanted, ["doc_id", "version"]).select("doc_id", "version", "text", "places")
                  .mapInArrow(read, "doc_id long, version long, start long, end long, before binary, after binary")
                  .dropDuplicates(["doc_id", "version", "start", "end"]), "surroundings")


def _same(words: np.ndarray, others: bytes) -> int:
    """How many words from the start on are equal."""
    other = np.frombuffer(others, np.uint64)[:len(words)]
    differ = np.flatnonzero(words[:len(other)] != other)
    return int(differ[0]) if len(differ) else len(other)


def extended(words: np.ndarray, runs: list[dict], min_words: int) -> list[tuple[int, int, int]]:
    """The runs of one text as (start, end, first_doc_id), with exact ends; runs that then meet become one."""
    grown = sorted((r["start"] - _same(words[:r["start"]][::-1], r["before"]),
                    r["end"] + _same(words[r["end"]:], r["after"]), r["first_doc_id"]) for r in runs)
    found: list[tuple[int, int, int]] = []
    for start, end, first in grown:
        if found and start <= found[-1][1]:
            last = found.pop()
            start, end, first = last[0], max(end, last[1]), min(first, last[2])
        found.append((start, end, first))
    return [f for f in found if f[1] - f[0] >= min_words]


def _extend(documents: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """Runs of repeated paragraphs, extended by the words they share with the documents that keep their ends."""
    place = ["doc_id", "version", "start", "end"]
    around = _surroundings(documents, runs.select("left.*").union(runs.select("right.*")).distinct())
    before = around.select(F.struct(*place).alias("left"), "before")
    after = around.select(F.struct(*place).alias("right"), "after")
    wanted = (runs.join(before, "left").join(after, "right").groupBy("doc_id", "version")
              .agg(F.collect_list(F.struct("start", "end", "first_doc_id", "before", "after")).alias("runs")))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = [], []
            for row, (text, found) in enumerate(zip(batch["text"], batch["runs"].to_pylist())):
                exact = extended(word_hashes(text.as_py().encode().lower()), found, min_words)
                rows += [row] * len(exact)
                spans += exact
            at = pa.array(rows, pa.int64())
            yield pa.record_batch([batch["doc_id"].take(at), batch["version"].take(at),
                                   *(pa.array(c, pa.int64()) for c in list(zip(*spans)) or [[]] * 3)],
                                  ["doc_id", "version", "start_word", "end_word", "first_doc_id"])

    return (texts.join(wanted, ["doc_id", "version"]).select("doc_id", "version", "text", "runs")
            .mapInArrow(extend, "doc_id long, version long, start_word long, end_word long, first_doc_id long").distinct())


def repeated_passages(documents: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages to remove: (doc_id, version, start_word, end_word, first_doc_id).

    Each is a run of at least ``min_words`` words whose paragraphs documents with a smaller doc_id
    hold too; first_doc_id is the smallest of these. At both ends it goes on for as long as the words
    equal those of the document that keeps the paragraph there. A shorter run is no repeat, and a
    passage is found only if a whole paragraph lies in it. Words are runs of anything but ASCII white space,
    compared with A-Z lower-cased. ``version`` is a hash of the text, which tells apart rows that
    share a doc_id. Null and empty texts and rows without a doc_id take no part; exactly repeated
    rows count once. Only doc_id and text are read.
    """
    bands = bands_for(percent, RECALL)
    paragraphs = _paragraphs(documents, bands)
    keyed = paragraphs.where("band0 IS NOT NULL").select(
        "item", F.explode(F.array(*(f"band{k}" for k in range(bands)))).alias("key"))
    shared = stored(shared_keys(keyed), "shared-bands")
    sets = _sets(documents, paragraphs, shared.select("item").distinct())
    _, groups = cluster(shared, sets.select("item", "size", *SKETCH, "second", F.lit(None).cast("binary").alias("wide")),
                        lambda items: sets.join(items, "item").select("item", "members"), percent, families=True)
    # Most paragraphs occur once; only the others are joined to their places.
    found = (paragraphs.groupBy("item").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
             .join(groups, "item", "left").where("low < high OR component IS NOT NULL")
             .withColumn("component", F.coalesce("component", "item")))
    firsts = (found.groupBy("component").agg(F.min("low").alias("first_doc_id"), F.max("high").alias("last"))
              .where("first_doc_id < last").drop("last"))
    found = sent_if_small(found.select("item", "component").join(firsts, "component"), "repeated-items")
    repeated = stored(paragraphs.select("doc_id", "version", "start", "end", "item").join(found, "item").drop("item").distinct(),
                      "repeated-paragraphs")
    kept = repeated.where("doc_id = first_doc_id").groupBy("component").agg(
        F.min(F.struct("doc_id", "version", "start", "end")).alias("place"))
    spare = repeated.where("doc_id != first_doc_id")
    text = Window.partitionBy("doc_id", "version").orderBy("start")
    runs = spare.withColumn("opens", F.coalesce(F.col("start") != F.lag("end").over(text), F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(text))
    runs = runs.groupBy("doc_id", "version", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"),
        F.min_by("component", "start").alias("opening"), F.max_by("component", "start").alias("closing"))
    runs = runs.join(kept.toDF("opening", "left"), "opening").join(kept.toDF("closing", "right"), "closing")
    return _extend(documents, stored(runs.drop("run", "opening", "closing"), "repeated-runs"), min_words)


def remove_repeated_passages(documents: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text) of all rows, without the words of `repeated_passages` and the gaps before them."""
    spare = (repeated_passages(documents, percent, min_words).groupBy("doc_id", "version")
             .agg(F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias("spans")))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_left = [without_words(t, s) if s else t for t, s in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
            yield pa.record_batch([batch["doc_id"], pa.array(texts_left, pa.string())], ["doc_id", "text"])

    return texts.join(spare, ["doc_id", "version"], "left").mapInArrow(cut, "doc_id long, text string")


def without_words(text: str, spans: list[dict]) -> str:
    """The text without the words in these ranges; gaps before removed words go with them."""
    ends = [0] + [m.end() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for span in spans:
        parts.append(text[at:ends[span["start_word"]]])
        at = ends[span["end_word"]]
    return "".join(parts) + text[at:]
