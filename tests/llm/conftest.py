"""Rows that the tests build themselves: nulls, repeats, very long texts and clashing column names."""

from __future__ import annotations

import random

import pytest

EXTRA = "doc_id long, text string, item long, key string, component string, removed string, hit_id long"


def prose(seed: int, words: int) -> str:
    """Made-up text of distinct-looking words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    base = prose(1, 200)
    near = " ".join("changed" if k == 100 else w for k, w in enumerate(base.split()))
    texts = [(1, base), (2, base), (3, near), (3, near), (4, None), (5, ""), (6, " \n\t "), (7, "two words"),
             (8, "TWO words"), (9, prose(2, 60_000)), (None, base), (10, prose(3, 150) + " <|endoftext|> é 𐌰")]
    return spark.createDataFrame([(d, t, 0, "k", "c", "r", 1) for d, t in texts], EXTRA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], EXTRA)
