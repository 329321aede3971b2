"""Toxic passages: maximum-scoring segments of token log-odds, with extreme-value calibration.

A token scores by how much more often it occurs in toxic than in clean labelled documents, with a
Dirichlet prior from its frequency in all documents, less a constant that makes common text score
below zero. A linear scan then finds every segment that no extension or cut improves. How
surprising the score S of a segment is in a text of n tokens follows from extreme-value theory:
chance alone gives about n * exp(-lambda * S) such segments, with lambda computed from the corpus.
The surprise of a document's segments, fitted to labelled documents that the token scores have not
seen, gives its probability of being toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.hashing import mix, word_hashes
from citypulse.llm.storage import sent_if_small, stored

BUCKETS = 1 << 19
LABELLED_DOCUMENTS = 100_000
CALIBRATION_SHARE = 4
STEM_BYTES = 7
# Prior observations per token: a constant, and a share of what its overall frequency predicts.
PRIOR_COUNT = 5.0
PRIOR_SHARE = 0.05
MARGIN = 1.5
# The surprise of a text without any segment, below that of nearly all others.
NO_SEGMENT = -8.0
PUNCTUATION = str.maketrans({c: " " for c in "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~«»¡¿“”„…"})
PASSAGE = "array<struct<start: int, end: int, score: double>>"


def token_buckets(text: str | None) -> np.ndarray:
    """The hash buckets of each token and of its stem, as two rows.

    Tokens are lower-cased words without punctuation; a stem is a token's first STEM_BYTES bytes.
    """
    plain = (text or "").lower().translate(PUNCTUATION).encode()
    both = np.stack([word_hashes(plain), word_hashes(plain, STEM_BYTES) ^ np.uint64(1 << 40)])
    return (mix(both) % np.uint64(BUCKETS)).astype(np.int64)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), by the linear-time scan of Ruzzo and Tompa.

    Only positive scores are visited one by one; what lies between them is summed up beforehand.
    """
    positive = np.flatnonzero(scores > 0)
    before = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list[float]] = []  # start, end, running sum before and after
    for start in positive.tolist():
        low, high, begin, end = before[start], before[start + 1], start, start + 1
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                break
            begin, low = found[k][0], found[k][2]
            del found[k:]
        found.append([begin, end, low, high])
    return [(int(b), int(e), float(high - low)) for b, e, low, high in found]


def token_scores(documents: DataFrame, labelled: dict[int, int]) -> tuple[np.ndarray, float]:
    """The score of each token bucket and the decay rate lambda of chance segments.

    Every document counts towards the background; those in ``labelled`` also for their class.
    """
    keys = np.array(sorted(labelled), np.int64)
    toxic = np.array([labelled[k] for k in keys.tolist()], bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, BUCKETS), np.int64)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = token_buckets(text.as_py()).ravel()
                np.add.at(counts[0], tokens, 1)
                at = np.searchsorted(keys, doc_id) if doc_id is not None else len(keys)
                if at < len(keys) and keys[at] == doc_id:
                    np.add.at(counts[1 if toxic[at] else 2], tokens, 1)
        used = np.flatnonzero(counts[0])
        for part in np.array_split(used, len(used) // 50_000 + 1):
            yield pa.record_batch([pa.array(part), *(pa.array(c[part]) for c in counts)], ["bucket", "n", "toxic", "clean"])

    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(count, "bucket long, n long, toxic long, clean long")
            .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    table = rows.toArrow()  # at most BUCKETS rows
    counts = np.zeros((3, BUCKETS))
    for row, name in enumerate(("n", "toxic", "clean")):
        counts[row, table["bucket"].to_numpy()] = table[name].to_numpy()
    share = counts[0] / max(1.0, counts[0].sum())
    sizes = np.maximum(1.0, counts[1:].sum(axis=1))
    prior = PRIOR_COUNT + PRIOR_SHARE * sizes.sum() * share
    # without evidence both classes get the same rate, so the token's log-odds are 0
    rates = [(c + prior * size / sizes.sum()) / size for c, size in zip(counts[1:], sizes)]
    scores = np.clip(np.log(rates[0] / rates[1]), -MARGIN, 8.0) - MARGIN
    return scores.astype(np.float32), _decay(scores, share)


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of sum(share * exp(rate * scores)) = 1, by bisection."""
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        if float((share * np.exp(middle * scores)).sum()) < 1:
            low = middle
        else:
            high = middle
    return max(low, 1e-3)


def find_passages(documents: DataFrame, scores: np.ndarray, decay: float) -> DataFrame:
    """(doc_id, strongest, total, passages): how surprising a document's segments are.

    A segment's surprise is lambda * S - ln(n); it is significant above 0, where chance would give
    less than one in the text. ``strongest`` is the highest surprise, ``total`` the logarithm of all
    segments' summed lambda * S, and passages are the significant ones, in tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scores)  # BUCKETS numbers

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, total, passages = [], [], []
            for text in batch["text"]:
                tokens = token_buckets(text.as_py())
                chance = np.log(tokens.shape[1] + 1)
                found = [(b, e, decay * s) for b, e, s in segments(shared.value[tokens].max(axis=0).astype(float))]
                best.append(max(x[2] for x in found) - chance if found else NO_SEGMENT)
                total.append(np.log1p(sum(x[2] for x in found)))
                found = [(b, e, s - chance) for b, e, s in found if s > chance]
                passages.append([dict(zip(("start", "end", "score"), x)) for x in found])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.record_batch([batch["doc_id"], pa.array(best, pa.float64()), pa.array(total, pa.float64()),
                                   pa.array(passages, kind)], ["doc_id", "strongest", "total", "passages"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan, f"doc_id long, strongest double, total double, passages {PASSAGE}"))


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly regularised; the intercept comes first."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.01 * weights)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = LABELLED_DOCUMENTS) -> DataFrame:
    """Per document: doc_id, score (0 to 1, the probability of label 1) and its toxic passages.

    ``labels`` holds (doc_id, toxic) to learn from, and nothing to be tested on. At most
    ``max_labelled`` of them are used, picked by a hash of doc_id; a quarter of these calibrates.
    Labels with a null are ignored, and 1 wins where a doc_id has both. If a class is missing, all
    scores are 0. One row per input row, repeated rows included. A null or empty text has no
    passages and gets the lowest score. Only doc_id and text of the documents are read.
    """
    documents = documents.select("doc_id", "text")
    sample = {r.doc_id: int(r.toxic) for r in
              labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id", F.lit("sample"))).limit(max_labelled).collect()}
    held = {d for k, d in enumerate(sample) if k % CALIBRATION_SHARE == 0}
    if len({sample[d] for d in held}) < 2 or len({sample[d] for d in sample.keys() - held}) < 2:
        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"),
                                F.array().cast(PASSAGE).alias("passages"))
    scores, decay = token_scores(documents, {d: t for d, t in sample.items() if d not in held})
    found = stored(find_passages(documents, scores, decay), "passages")
    known = documents.sparkSession.createDataFrame([(d, sample[d]) for d in held], "doc_id long, toxic int")
    seen = found.join(F.broadcast(known), "doc_id").select("strongest", "total", "toxic").limit(2 * max_labelled).toPandas()
    weights = _fit(seen[["strongest", "total"]].to_numpy(), seen["toxic"].to_numpy())
    logit = F.lit(float(weights[0])) + sum(float(w) * F.col(c) for w, c in zip(weights[1:], ("strongest", "total")))
    return found.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "passages")


def remove_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they are.

    Rows without a doc_id are kept. If a doc_id occurs more than once, the highest score counts.
    """
    toxic = sent_if_small(score_toxicity(documents, labels).where(F.col("score") >= threshold).select("doc_id").distinct(),
                          "toxic-documents")
    return documents.join(toxic, "doc_id", "left_anti").select(*documents.columns)
