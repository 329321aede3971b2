"""Evidence ledgers built from analyst memos, and the numeric faithfulness of memos.

A run's ledger numbers items across all its memos. Each memo first builds its own items as
an array (tool calls, then the memo itself); a running sum of item counts over the run's
memos gives each memo its offset, so numbering needs one window per run over memo rows,
never over exploded items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.text import is_blank, strip_ws

SUMMARY_CHARS = 200
# Tool whose results come from outside the panel.
EXTERNAL_TOOL = "search_external_events"

# One JSON lexical token: a string literal (skipped) or a number (captured in group 1). The
# possessive quantifier keeps no way back, so strings of any length need no stack.
JSON_NUMBER_TOKEN = r'"(?:[^"\\]|\\.)*+"|(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
# The value of a memo's "- key_numbers:" bullet line.
KEY_NUMBERS_LINE = r"(?m)^- key_numbers:[ \t]*(.*)$"


def memo_items(memo: Column | None = None) -> Column:
    """Array of this memo's ledger items: one per tool call, then one for a non-blank memo."""
    calls = F.transform(F.coalesce(F.col("tool_calls"), F.array()), lambda c: F.struct(
        c["name"].alias("tool_name"),
        F.when(c["name"] == EXTERNAL_TOOL, "external").otherwise("observation")
        .alias("evidence_type"),
        F.substring(F.coalesce(c["result"], F.lit("")), 1, SUMMARY_CHARS).alias("summary")))
    text = F.col("memo_markdown") if memo is None else memo
    inference = F.when(~is_blank(text), F.array(F.struct(
        F.lit(None).cast("string").alias("tool_name"),
        F.lit("inference").alias("evidence_type"),
        F.substring(text, 1, SUMMARY_CHARS).alias("summary")))).otherwise(
        F.array().cast("array<struct<tool_name:string,evidence_type:string,summary:string>>"))
    return F.concat(calls, inference)


def evidence_ledger(memos: DataFrame) -> DataFrame:
    """Each run's ledger: ids ev_001.. over memos ordered by round, then name."""
    with_items = memos.select("run_id", "round", "name", memo_items().alias("items"))
    w = (Window.partitionBy("run_id").orderBy("round", "name")
         .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(F.sum(F.size("items")).over(w), F.lit(0))
    # The offset is computed on memo rows before the items are exploded.
    placed = (with_items.select("run_id", "name", "items", offset.alias("offset"))
              .select("run_id", "name", "offset", F.posexplode("items").alias("pos", "item")))
    return placed.select(
        "run_id",
        F.format_string("ev_%03d", (F.col("offset") + F.col("pos") + 1).cast("int")).alias("id"),
        F.col("name").alias("agent_name"),
        F.col("item.tool_name").alias("tool_name"),
        F.col("item.evidence_type").alias("evidence_type"),
        F.col("item.summary").alias("summary"))


def cited_numbers(memo: Column) -> Column:
    """Comma-separated tokens of the memo's key_numbers bullet, trimmed, empties dropped."""
    line = F.regexp_extract(memo, KEY_NUMBERS_LINE, 1)
    tokens = F.transform(F.split(line, ","), lambda t: strip_ws(t))
    return F.filter(tokens, lambda t: t != "")


def json_numbers(text: Column) -> Column:
    """Every number token of a JSON text, as written; numbers inside strings are skipped."""
    found = F.regexp_extract_all(text, F.lit(JSON_NUMBER_TOKEN), 1)
    return F.filter(found, lambda t: t != "")


def numeric_faithfulness(memos: DataFrame) -> DataFrame:
    """Per memo with tool calls: cited numbers absent from its calls' results."""
    with_calls = memos.filter(F.size("tool_calls") > 0)
    available = F.flatten(F.transform("tool_calls",
                                      lambda c: json_numbers(F.coalesce(c["result"], F.lit("")))))
    missing = F.array_sort(F.array_distinct(F.array_except(
        cited_numbers(F.col("memo_markdown")), available)))
    return (with_calls.select("run_id", "round", "name", missing.alias("unsupported"))
            .withColumn("supported", F.size("unsupported") == 0))
