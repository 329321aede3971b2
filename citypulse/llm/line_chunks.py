"""Removing blocks of lines that other documents, or the same one, already hold.

A block is two or more neighbouring lines, blank ones not counted. Any such block is a chain of line
pairs, so it is found by its pairs: a line goes if it stands in a pair that occurs earlier. That
finds every repeated block whole, of whatever length and wherever it begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.storage import stored

# Above this many repeated pairs their hashes are joined in a shuffle instead of being broadcast.
BROADCAST_PAIRS = 1_000_000


def _pairs(documents: DataFrame, *, with_text: bool) -> DataFrame:
    """Each pair of neighbouring lines that are not blank: doc_id, version, start, end, hash and, if asked for, text."""
    def pair(start: Column, k: Column) -> Column:
        end = F.get("filled", k + 1)
        first, second = F.get("lines", start), F.get("lines", end)
        text = [F.concat(first, F.lit("\n"), second).alias("pair")] if with_text else []
        return F.struct(start.alias("start"), end.alias("end"), F.xxhash64(first, second).alias("hash"), *text)

    rows = documents.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    rows = rows.withColumn("filled", F.filter(F.sequence(F.lit(0), F.size("lines") - 1),
                                              lambda i: F.get("lines", i).rlike(r"\S") & (F.size("lines") > 1)))
    starts = F.slice("filled", 1, F.greatest(F.size("filled") - 1, F.lit(0)))
    return rows.select("doc_id", "version", F.inline(F.transform(starts, pair)))


def repeated_blocks(documents: DataFrame) -> DataFrame:
    """Per document with repeats: doc_id, version (a hash of its text) and the removed line ranges.

    Ranges are (start, end), both included, and may overlap. Pairs are grouped by hash; then their
    bytes are compared, and a group whose bytes differ is left alone. A pair that overlaps its own
    first occurrence, as in three equal lines, is no repeat.
    """
    repeated = stored(_pairs(documents, with_text=False).groupBy("hash").agg(F.count("*").alias("n"))
                      .where("n > 1").select("hash"), "repeated-pairs")
    few = repeated.count() <= BROADCAST_PAIRS
    found = stored(_pairs(documents, with_text=True).join(F.broadcast(repeated) if few else repeated, "hash"),
                   "pair-occurrences")
    firsts = found.groupBy("hash").agg(F.min(F.struct("doc_id", "version", "start", "end")).alias("first"),
                                       F.min("pair").alias("low"), F.max("pair").alias("high"))
    firsts = firsts.where("low = high").select("hash", "first")
    in_first = (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
                & (F.col("start") <= F.col("first.end")))
    spare = (found.select("hash", "doc_id", "version", "start", "end")
             .join(F.broadcast(firsts) if few else firsts, "hash").where(~in_first))
    return spare.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("removed"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without blocks of lines that occur earlier, with n_removed_lines per document.

    Earlier means a smaller doc_id, null first, or a place further up in the same text. Every row
    stays, one whose lines are all repeated with an empty text; a null text stays null. Rows that
    repeat exactly count as one document and are treated alike. Other columns are kept, save those
    whose names start with an underscore and clash with the ones used here; n_chars, if there is one,
    is set anew where lines were removed.
    """
    removed = repeated_blocks(documents).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("removed").alias("_removed"))
    rows = documents.withColumn("_text_hash", F.xxhash64("text")).join(
        removed, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_hash") == F.col("_version")), "left")
    rows = rows.withColumn("_lines", F.split("text", "\n"))
    gone = F.array_distinct(F.flatten(F.transform("_removed", lambda r: F.sequence(r["start"], r["end"]))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone)
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    changed = F.col("_removed").isNotNull()
    rows = rows.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                               .cast(documents.schema["n_chars"].dataType))
    columns = [c for c in documents.columns if c != "n_removed_lines"]
    return rows.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias("n_removed_lines"))
