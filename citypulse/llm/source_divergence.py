"""How far the sources of each language differ in their words, by hash-consed segment trees.

Each source's word counts, over the terms that its language keeps, form the leaves of a segment tree.
Equal subtrees of any sources share one node, so the many rare terms take few nodes. Two sources are
compared by walking down both trees at once: a pair of nodes that turns up in several places is priced once
and multiplied. Terms are dealt into blocks with a tree each, so no task sees a whole vocabulary.

Shares of words are whole billionths and all arithmetic is exact. A source with smoothed share p of a term
diverges from another, or from its language, with share q by ``(p - q)^2 / q``, rounded down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.hashing import firsts_of_runs
from citypulse.llm.storage import stored

# What each byte of a text becomes: ASCII letters are lower-cased, other ASCII characters part terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
BILLION = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# A block holds this many counts, zeros included: terms times sources.
BLOCK_CELLS = 1 << 17
PAIR_SCHEMA = "lang string, source string, item string, value long"


def _count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each (lang, source, term) in one batch of documents."""
    data = " ".join([*batch["text"].to_pylist(), ""]).encode().translate(TERM_BYTES)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20) + 1
    bounds = np.concatenate([[0], ends]).astype(np.int64)
    # Each word ends with its space; a word that is only a space is none.
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    encoded = words.dictionary_encode()
    last = np.searchsorted(ends, np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1), "right")
    lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    counts = np.diff(last, prepend=0)
    held = np.diff(bounds) > 1
    n_terms, n_documents = len(encoded.dictionary), batch.num_rows
    keys = ((np.repeat(group, counts) * n_terms + encoded.indices.to_numpy()) * n_documents
            + np.repeat(np.arange(n_documents), counts))[held]
    keys.sort()
    terms = keys // max(1, n_documents)
    starts = firsts_of_runs(terms)
    documents = np.add.reduceat(np.diff(keys, prepend=-1) != 0, starts, dtype=np.int64) if len(keys) else starts
    group, code = terms[starts] // max(1, n_terms), terms[starts] % max(1, n_terms)
    return pa.record_batch([
        lang.dictionary.take(pa.array(group // max(1, len(source.dictionary)))),
        source.dictionary.take(pa.array(group % max(1, len(source.dictionary)))),
        pc.binary_slice(encoded.dictionary.take(pa.array(code)).cast(pa.binary()), 0, -1).cast(pa.string()),
        pa.array(np.diff(starts, append=len(terms))), pa.array(documents)], ["lang", "source", "term", "n", "documents"])


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term in each source and documents with it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_count_batch(batch) for batch in batches if batch.num_rows)

    return (documents.select("text", "lang", "source")
            .mapInArrow(count, "lang string, source string, term string, n long, documents long")
            .repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, at least 1; wide decimals keep it exact."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)"),
                           (total + terms).cast("decimal(20,0)")) + 1


def share_nodes(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of ``counts``, which share equal subtrees.

    Returns the distinct counts that leaves stand for, then per level upwards the left and right child of
    each distinct node, and each row's root. Where a level has an odd number of nodes, the last is paired
    with -1, which holds nothing.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        if nodes.shape[1] % 2:
            nodes = np.concatenate([nodes, np.full((len(nodes), 1), -1)], axis=1)
        base = nodes.max() + 2
        keys, parents = np.unique((nodes[:, ::2] + 1) * base + nodes[:, 1::2] + 1, return_inverse=True)
        levels.append((keys // base - 1, keys % base - 1))
        nodes = parents.reshape(len(nodes), -1)
    return values, levels, nodes[:, 0]


def compare_trees(levels: list[tuple[np.ndarray, np.ndarray]], root: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
    """The leaf pairs of one tree and each of several others, as (other's position, leaf, other's leaf, times).

    Going down a level, equal pairs of nodes are merged and their times added up, so each is visited once.
    """
    which, a, b = np.arange(len(others)), np.full(len(others), root), others
    times = np.ones(len(others), np.int64)
    for left, right in reversed(levels):
        a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
        which, times, base = np.tile(which, 2), np.tile(times, 2), max(left.max(), right.max()) + 1
        held = a >= 0
        keys, place = np.unique((which[held] * base + a[held]) * base + b[held], return_inverse=True)
        times = np.bincount(place, times[held], len(keys)).astype(np.int64)
        which, a, b = keys // base**2, keys // base % base, keys % base
    return which, a, b, times


def _compare_block(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """What the terms of one block add to the divergence of each ordered pair of sources."""
    names, totals = sources["source"].to_pylist(), sources["total"].to_pylist()
    term, source = terms["term"].combine_chunks().dictionary_encode(), terms["source"].combine_chunks()
    counts = np.zeros((len(names), len(term.dictionary)), np.int64)
    counts[pc.index_in(source, pa.array(names)).to_numpy(), term.indices.to_numpy()] = terms["n"].to_numpy()
    # Terms with equal counts lie side by side, so that subtrees are alike.
    counts = counts[:, np.lexsort(counts)]
    out = np.zeros((len(names), len(names)), np.int64)
    if counts.size:
        values, levels, roots = share_nodes(counts)
        shares = np.array([[BILLION * (c + 1) // total + 1 for c in values.tolist()] for total in totals], np.int64)
        for k in range(len(names) - 1):
            which, a, b, times = compare_trees(levels, roots[k], roots[k + 1:])
            p, q = shares[k, a], shares[which + k + 1, b]
            for row, column, by in ((k, which + k + 1, q), (which + k + 1, k, p)):
                np.add.at(out, (row, column), (p - q) ** 2 // by * times)
    row, column = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(row), pa.string()), "source": pa.array(names).take(pa.array(row)),
                     "item": pa.array(names).take(pa.array(column)), "value": pa.array(out[row, column])})


def audit_sources(documents: DataFrame) -> DataFrame:
    """Which sources of a language differ most from each other, and by which terms.

    ``documents`` has text, lang and source; a null in any counts as an empty string, other columns are
    ignored, and repeated rows are documents of their own. Terms are runs of ASCII letters, lower-cased,
    and non-ASCII characters. A language keeps the terms found in at least MIN_DOCUMENTS of its documents.

    Returns lang, source, part, item, value and rank. In part ``pair`` the item is each other source of
    the language, and value how far the source diverges from it over all kept terms. In part ``term`` the
    items are the TOP_TERMS terms by which the source, using them more, diverges most from its whole
    language. Ranks start at 1 per source and part, highest value first, ties by item.
    """
    documents = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    by_term = Window.partitionBy("lang", "term")
    uses = stored(count_terms(documents).withColumn("found_in", F.sum("documents").over(by_term))
                  .where(F.col("found_in") >= MIN_DOCUMENTS)
                  .select("lang", "term", "source", "n", F.sum("n").over(by_term).alias("lang_n")), "terms")
    sources = (documents.groupBy("lang", "source").agg(F.lit(0).alias("n"))
               .unionByName(uses.select("lang", "source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n")))
    languages = uses.groupBy("lang", "term").count().groupBy("lang").agg(F.count("*").alias("terms"))
    by_lang = Window.partitionBy("lang")
    sources = stored(sources.join(languages, "lang", "left").select(
        "lang", "source", "n", F.coalesce("terms", F.lit(0)).alias("terms"), F.sum("n").over(by_lang).alias("all_n"),
        (F.coalesce("terms", F.lit(0)) * F.count("*").over(by_lang) / BLOCK_CELLS + 1).cast("long").alias("blocks")), "sources")

    blocks = sources.groupBy("lang").agg(F.first("blocks").alias("blocks"))
    dealt = uses.join(blocks, "lang").select("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "term", "source", "n")
    groups = sources.select("lang", "source", (F.col("n") + F.col("terms")).alias("total"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pairs = (dealt.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block")).applyInArrow(_compare_block, PAIR_SCHEMA)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("all_n"), F.col("terms"))
    marked = (uses.join(sources.withColumnRenamed("n", "total"), ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
              .withColumn("value", F.expr("(p - q) * (p - q) div q")).withColumn("part", F.lit("term")))

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs).unionByName(ranked(marked).where(F.col("rank") <= TOP_TERMS))
