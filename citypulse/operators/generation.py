"""Batch text generation: apply a caller's text model to a column of prompts.

The model client is made once per partition by ``client_factory`` inside the task, and the
prompts travel to it in Arrow batches through ``mapInPandas``. A failing prompt does not
fail the task: its error text is returned in the ``error`` column. Every row carries the
SHA-256 of its prompt, so results can be stored keyed by prompt and a re-run task rewrites
the same keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GENERATED_SCHEMA = ("prompt_id string, prompt_hash string, text string, prompt_tokens int, "
                    "completion_tokens int, error string")

# A client takes a prompt and returns (text, prompt_tokens, completion_tokens).
Client = Callable[[str], tuple[str, int, int]]


def generate_text(prompts: DataFrame, client_factory: Callable[[], Client],
                  id_col: str = "prompt_id", prompt_col: str = "prompt") -> DataFrame:
    """One generated row per prompt row: text, token counts and error (null on success)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            texts, p_tok, c_tok, errors = [], [], [], []
            for prompt in pdf["prompt"].tolist():
                try:
                    text, p, c = client(prompt if prompt is not None else "")
                    texts.append(text)
                    p_tok.append(p)
                    c_tok.append(c)
                    errors.append(None)
                except Exception as err:  # one bad prompt must not fail the batch
                    texts.append(None)
                    p_tok.append(None)
                    c_tok.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            yield pd.DataFrame({"prompt_id": pdf["prompt_id"], "prompt_hash": pdf["prompt_hash"],
                                "text": texts, "prompt_tokens": pd.array(p_tok, dtype="Int32"),
                                "completion_tokens": pd.array(c_tok, dtype="Int32"),
                                "error": errors})

    return (prompts.select(F.col(id_col).cast("string").alias("prompt_id"),
                           F.col(prompt_col).alias("prompt"),
                           F.sha2(F.coalesce(F.col(prompt_col), F.lit("")), 256).alias("prompt_hash"))
            .mapInPandas(run, GENERATED_SCHEMA))


def echo_client() -> Client:
    """An offline client for runs without a model service: it returns the whole prompt and
    counts white-space separated words as tokens."""
    def call(prompt: str) -> tuple[str, int, int]:
        return prompt, len(prompt.split()), len(prompt.split())
    return call
