"""Quality rules kept as a ledger: measured once, judged many times.

`measure` evaluates every rule once per document and stores the measurements and one bit per
failed rule. A policy is a named, versioned set of rules; applying one, changing one or asking
what each rule contributes needs only the stored bits, never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Each rule names the documents that fail it, in terms of the measurements. A rule's bit is its
# position here: append new rules at the end, so that stored ledgers keep their meaning.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "10 * n_capitals > 3 * word_chars",
}
POLICIES = {
    "base-1": ("too_few_words", "repeated_phrases"),
    "prose-1": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def measure(documents: DataFrame) -> DataFrame:
    """The ledger: doc_id, the measurements and failed_rules, one bit per rule of RULES.

    One row per input row, repeated rows included. A null text has no words or lines, like an
    empty one. Words are runs of anything but ASCII white space; a line counts if it has a word;
    a repeated word lies in a run of three words that the text holds at least twice. Only doc_id
    and text are read. Nothing is shuffled: every measurement comes from the row's own text.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text",
                       F.array_remove(F.split("text", SPACE + "+"), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    rows = rows.select("*", _runs(F.col("words")).alias("runs"))
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        "words", _twins(F.col("runs"), lambda run: F.shiftright(run, 31)).alias("maybe"))
    rows = rows.select("*", _repeats(F.col("words"), F.col("maybe")).alias("repeats"))
    rows = rows.select("*", _covered(F.col("repeats")).alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return rows.select("doc_id", *MEASURES, sum(bits[1:], bits[0]).cast("long").alias("failed_rules"))


def _hash_at(words: Column, place: Column) -> Column:
    return F.xxhash64(*(F.get(words, place + k) for k in range(REPEAT_WINDOW)))


def _runs(words: Column) -> Column:
    """Sorted longs, one per run of words: 33 bits of its hash, then its place in 31 bits."""
    last = F.size(words) - REPEAT_WINDOW
    places = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.sort_array(F.transform(
        places, lambda i: F.shiftleft(_hash_at(words, i), 31).bitwiseOR(i.cast("long"))))


def _twins(ordered: Column, key) -> Column:
    """The members of a sorted array whose key equals that of a neighbour."""
    return F.filter(ordered, lambda x, i: (key(F.get(ordered, i + 1)) == key(x)) | (key(F.get(ordered, i - 1)) == key(x)))


def _repeats(words: Column, maybe: Column) -> Column:
    """The runs among ``maybe`` that really repeat, by their full hash, as (hash, place)."""
    def full(run: Column) -> Column:
        place = run.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
        return F.struct(_hash_at(words, place).alias("hash"), place.alias("place"))
    return F.sort_array(F.transform(maybe, full))


def _covered(runs: Column) -> Column:
    """How many words lie in repeated runs, overlaps counted once."""
    places = F.sort_array(F.transform(_twins(runs, lambda run: run["hash"]), lambda run: run["place"]))
    wide = F.lit(REPEAT_WINDOW)
    # each run adds its words up to the start of the next
    return F.aggregate(places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-REPEAT_WINDOW).alias("at")),
                       lambda total, place: F.struct(
                           (total["n"] + F.least(wide, place - total["at"])).alias("n"), place.alias("at")),
                       lambda total: total["n"])


def rule_mask(rules) -> int:
    """The bits of these rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: whether the document passes every rule of the policy."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents failing it, and those that only it rejects.

    Counts per combination of bits come first; there are at most 2 ** len(RULES) of them.
    """
    mask = rule_mask(POLICIES[policy])
    counts = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits"))
              .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).cast("long").alias("bit"))
                                for name in POLICIES[policy]))).alias("r")
    return (counts.select("bits", "n", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.expr("if(bits & r.bit != 0, n, 0)")), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.expr("if(bits = r.bit, n, 0)")), F.lit(0)).alias("n_rejected_by_it_alone")))
