"""The corpus operators applied to a folder of tables, with production settings.

Each function takes the session and the folder that holds ``documents``, ``labels``, ``benchmark``
and ``pages`` as Parquet tables, and returns its operator's result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import (best_fit_packing, decontamination, line_chunks, main_text, parity_join, passages,
                           quality_ledger, source_divergence, tier_packing, toxicity, warc)
from citypulse.llm.storage import read_table
from citypulse.session import job_folder

TOXIC_FROM = 0.7
POLICY = "prose-1"
BASE_POLICY = "base-1"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels.

    ``held_out`` marks the documents whose labels were left out, so that they can test the scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document with a smaller doc_id holds already."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without blocks of lines that stand elsewhere first."""
    return line_chunks.remove_repeated_lines(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and read their records back."""
    path = job_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return parity_join.near_copies(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies after packing into sequences of several lengths."""
    return tier_packing.piece_digests(tier_packing.pack_tiers(read_table(spark, folder, "documents")))


def packed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of an id matrix with segment ends and positions."""
    return best_fit_packing.pack_rows(read_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of all documents with the verdict of the current policy."""
    ledger = quality_ledger.apply_policy(quality_ledger.measure(read_table(spark, folder, "documents")), POLICY)
    base = F.lit(quality_ledger.rule_mask(quality_ledger.POLICIES[BASE_POLICY]))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.col("failed_rules").bitwiseAND(base) != 0).alias("base_failed"), "kept", "failed_rules")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"))
