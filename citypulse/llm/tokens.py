"""Token ids of texts, from a public tokenizer's vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

END_OF_DOCUMENT = 1
DEFAULT_FILE = "byte_bpe_50k.json"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to unsigned 32-bit ids, the ones `tokenizers` gives for this file.

    No ids are added around the text. A plain byte-level BPE vocabulary whose ids follow its merge
    order is run by tiktoken, which gives the same ids several times faster.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ranks = _byte_ranks(spec)
    if ranks is None:
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    import tiktoken

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    fast = tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: fast.encode_to_numpy(text, allowed_special="all")


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Byte strings by id, if the file is a plain byte-level BPE; else None."""
    splitter, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if (model.get("type") != "BPE" or spec.get("normalizer") or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)
            or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
        return None
    vocabulary = model["vocab"]
    for rank, merge in enumerate(model["merges"], start=256):
        if vocabulary.get("".join(merge if isinstance(merge, list) else merge.split(" "))) != rank:
            return None
    # byte-level files show printable bytes as themselves and the others, in order, from U+0100 on
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    letter = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(letter[c] for c in word): rank for word, rank in vocabulary.items() if word not in special}
