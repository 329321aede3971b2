"""Hashes of words, shingles and word sets, vectorised over the bytes of one text.

Words are runs of bytes other than ASCII white space. All hashes are unsigned 64-bit
values that depend only on the content, so every task computes the same ones.
"""

from __future__ import annotations

import re

import numpy as np

SHINGLE_WORDS = 5
SKETCH_LONGS = 8

_SPACE = re.compile(rb"[ \t-\r]")
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BLOCK = 1 << 22
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    out = np.empty(count, np.uint64)
    value = 1
    for k in range(count):
        out[k] = value
        value = value * base % 2**64
    return out


_LOW = _powers(_BASE, 4096)
_HIGH = _powers(pow(_BASE, 4096, 2**64), 4096)
_ORDER = _powers(0xD1342543DE82EF95, 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes, prefix: int | None = None) -> np.ndarray:
    """One hash per word, or per word's first ``prefix`` bytes, in order.

    Long texts are worked off in blocks that end between words.
    """
    parts, at = [], 0
    while at < len(text):
        gap = _SPACE.search(text, at + _BLOCK) if at + _BLOCK < len(text) else None
        end = gap.start() if gap else len(text)
        parts.append(_block_hashes(np.frombuffer(text, np.uint8, end - at, at), prefix))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _block_hashes(data: np.ndarray, prefix: int | None) -> np.ndarray:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = data[inside[1:-1]].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    weights = _LOW[place & 4095]
    if lengths.max() > 4096:
        weights = weights * _HIGH[(place >> 12) & 4095]
    if prefix:
        weights = np.where(place < prefix, weights, np.uint64(0))
    return mix(np.add.reduceat(letters * weights, firsts))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words; a shorter, non-empty text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total += words[k:k + count] * _ORDER[k + 1]
    return mix(total)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct five-word shingles of a text, sorted."""
    shingles = np.sort(window_hashes(words, SHINGLE_WORDS))
    return shingles[firsts_of_runs(shingles)]


def firsts_of_runs(values: np.ndarray) -> np.ndarray:
    """The positions at which a sorted array takes a new value."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a whole set, whatever its order."""
    total = mix(shingles ^ np.uint64(_BASE)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """Parity bits as signed longs: each shingle flips one bit. ``longs`` must be a power of two.

    A shingle in both of two sets flips the same bit in both sketches, so the number of
    differing bits never exceeds the number of shingles that are in one set only.
    """
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (64 * longs - 1), minlength=64 * longs) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def long_sketch(shingles: np.ndarray) -> bytes | None:
    """A parity sketch with more than half a bit per shingle, for sets too large for the short one."""
    longs = 1 << (len(shingles) // 64).bit_length()
    return parity_sketch(shingles, longs).tobytes() if longs > 2 * SKETCH_LONGS else None


def sketch_distance(a: bytes, b: bytes) -> int:
    """Differing bits of two long sketches; the longer one is folded to the length of the shorter."""
    x, y = (np.frombuffer(s, np.uint64) for s in sorted((a, b), key=len))
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets without repeats share ``percent`` of their union; exact."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)
