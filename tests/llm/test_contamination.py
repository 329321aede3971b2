"""Benchmark hits against a plain search for every window, with the benchmark in one block and in several."""

from __future__ import annotations

import random
import re

import pytest

from citypulse.llm import decontamination


def _hits(text, items):
    """(words, words inside any occurrence of a window, items found) of one document."""
    def split(t):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words, inside, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        size = min(10, len(item))
        windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if size else set()
        for k in range(len(words) - size + 1 if size else 0):
            if tuple(words[k:k + size]) in windows:
                inside |= set(range(k, k + size))
                found.add(item_id)
    return len(words), len(inside), sorted(found)


@pytest.mark.parametrize("block", [50_000, 7])
def test_hits_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    rng = random.Random(8)

    def text(words):
        return "".join(rng.choice(["The", "the", "cat", "sat", "é", "x1", "on"]) + rng.choice([" ", ", ", "\n"]) for _ in range(words))

    items = [(f"i{k}", text(rng.choice([1, 3, 9, 10, 11, 25]))) for k in range(12)] + [("none", None), ("blank", " ,"), ("same", "the cat sat")]
    documents = [(k, text(rng.randrange(60))) for k in range(60)] + [(100, None), (101, ""), (102, "so " * 40 + items[5][1] + "so " * 20_000)]
    documents += [(200 + k, "so " * 12 + item.upper() + " so") for k, (_, item) in enumerate(items[:12])]
    found = decontamination.find_contamination(
        spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, items string, n_hit int").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, doc_id int"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {doc_id: _hits(text, items) for doc_id, text in documents}
