"""Finding and removing documents that quote benchmark items.

Every run of ten words of a benchmark item is a window; an item with fewer words is one window.
A window is found through one of its words, its anchor, the one that occurs in the fewest
windows. Document words are first tested against the set of anchors, which costs one hash look-up
per word, then together with the next word; only what is left is compared with whole windows, word
by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.storage import sent_if_small, stored

WINDOW_WORDS = 10
GAPS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Windows sent to all tasks at once. A larger benchmark is searched for in several such blocks.
BLOCK_WINDOWS = 50_000


def normal_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; null gives none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), GAPS), "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The distinct windows of all items: (anchor, place of the anchor, window, items).

    Items without words have no window. An item without an item_id counts as found, but there is
    no id to report.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)))
    windows = (items.where(F.size("words") > 0)
               .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, WINDOW_WORDS)))
                       .alias("window"))
               .groupBy("window").agg(F.collect_set("item_id").alias("items")))
    places = windows.select("window", "items", F.posexplode("window").alias("place", "anchor"))
    places = places.where((F.col("place") < F.size("window") - 1) | (F.size("window") == 1))
    common = places.groupBy("anchor").agg(F.count("*").alias("windows_with_it"))
    return (places.join(common, "anchor").groupBy("window")
            .agg(F.min(F.struct("windows_with_it", "anchor", "place")).alias("best"), F.first("items").alias("items"))
            .select("best.anchor", "best.place", "window", "items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (ids of the items found, sorted) and spans.

    n_hit counts the document's words that lie inside any occurrence of a window; spans lists the
    occurrences as (start, length) in words. One row per distinct doc_id and text, so exactly
    repeated rows give one. Documents without words, and all documents if the benchmark is empty,
    have no hits. Only doc_id and text, item_id and text are read.
    """
    windows = benchmark_windows(benchmark).cache()
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    words = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"),
                             normal_words(F.col("text")).alias("words"))
    if blocks > 1:
        # each block is searched for in the same words, so texts are split only once
        words = stored(words, "document-words")
        found = reduce(DataFrame.union, (_search(words, windows.where(F.pmod(F.xxhash64("anchor"), F.lit(blocks)) == k))
                                         for k in range(blocks)))
    else:
        found = _search(words, windows)
    per_doc = found.groupBy("doc").agg(F.first("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return per_doc.select(
        "doc.doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"), F.array_sort("spans").alias("spans"))


def _search(words: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc, n_words, span, items) per occurrence of one of these windows; a row without span if there is none."""
    pair = F.concat_ws(" ", "anchor", F.get("window", F.col("place") + 1))
    tests = windows.select("anchor", pair.alias("pair")).distinct().collect()
    anchors, pairs = {t.anchor for t in tests}, {t.pair for t in tests}
    alone = anchors & pairs

    def promising(word: Column, i: Column) -> Column:
        return word.isin(anchors) & (word.isin(alone) | F.concat_ws(" ", word, F.get("words", i + 1)).isin(pairs))

    places = F.filter(F.transform("words", lambda w, i: F.when(promising(w, i), i)), lambda i: i.isNotNull())
    reach = WINDOW_WORDS - 1
    near = F.transform(places, lambda i: F.struct(
        i.alias("at"), F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("around")))
    rows = words.select("doc", F.size("words").alias("n_words"), F.explode_outer(near).alias("near"))
    before = F.least(F.col("near.at"), F.lit(reach))
    rows = rows.select("doc", "n_words", "near", before.alias("before"), F.get("near.around", before).alias("word"))
    first = F.col("before") - F.col("place")
    hits = rows.join(F.broadcast(windows), (F.col("word") == F.col("anchor")) & (first >= 0) & (
        F.slice("near.around", F.greatest(first, F.lit(0)) + 1, F.size("window")) == F.col("window")), "left")
    span = F.struct((F.col("near.at") - F.col("place")).alias("start"), F.size("window").alias("length"))
    return hits.select("doc", "n_words", F.when(F.col("window").isNotNull(), span).alias("span"), "items")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their columns as they are.

    Rows with a null doc_id cannot be told apart and are kept only if none of them is hit.
    """
    hit = sent_if_small(find_contamination(documents, benchmark).where("n_hit > 0")
                        .select(F.col("doc_id").alias("hit_id")).distinct(), "contaminated-documents")
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")
