"""Packing documents into training sequences of several lengths, with next to no padding.

Documents are cut into full-length sequences first. Each remainder goes to the shortest context
length (tier) that holds it and opens a sequence of that length there; the gap is filled with the
longest shorter remainders that fit, and the last of it with the front of another one. Each task
packs the documents it has read, so nothing is shuffled, and what is open at the end of a batch
goes on in the next one.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tokens import END_OF_DOCUMENT, encoder, tokenizer_file

LONGEST = 2048
SHORTEST = 256
STEP_SEQUENCES = 16
PIECE = "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
SCHEMA = f"sequence_id long, tier int, step_group long, ids binary, pieces array<{PIECE}>"


def pack_tiers(documents: DataFrame, tokenizer: str | None = None, longest: int = LONGEST,
               shortest: int = SHORTEST, step_sequences: int = STEP_SEQUENCES) -> DataFrame:
    """Pack all documents; each token of each document lies in exactly one sequence.

    Returns one row per sequence: sequence_id; tier, its length in tokens, a power of two of at
    most ``longest``; ids, little-endian unsigned 32-bit; pieces, in order, with the document, the
    number of its tokens before the piece, the length, all its tokens and the offset in ids;
    and step_group. A step group holds as many tokens as ``step_sequences`` of the longest
    sequences, whatever tiers they are from; the last groups of a task may hold fewer.

    Tiers below ``shortest`` are used only for the last tokens of a task, which are cut at powers
    of two instead of being padded. A document ends with one end-of-document id, so a null or empty
    text is that id alone. Repeated rows are packed as often as they occur; a null doc_id stays
    null. An empty table gives no rows. Only doc_id and text are read. ``longest`` and ``shortest``
    must be powers of two.
    """
    path = tokenizer_file(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(path), TierPacker(longest, shortest)
        numbered = _numbered(longest, step_sequences)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                yield from numbered(packer.add(doc_id, np.append(encode(text.as_py() or ""), END_OF_DOCUMENT)))
            yield from numbered(packer.fill())
        yield from numbered(packer.finish(), last=True)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, SCHEMA)


class TierPacker:
    """Packs the remainders of one task. A piece is (length, order, doc_id, start, ids, doc_tokens)."""

    def __init__(self, longest: int, shortest: int):
        self.longest, self.shortest = longest, shortest
        self.pool: list[tuple] = []
        self.order = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Take a document; gives its full-length sequences and keeps the remainder."""
        full = len(ids) // self.longest * self.longest
        for start in range(0, full, self.longest):
            yield [self._piece(doc_id, start, ids[start:start + self.longest], len(ids))]
        if full < len(ids):
            self.pool.append(self._piece(doc_id, full, ids[full:], len(ids)))

    def fill(self) -> Iterator[list[tuple]]:
        """Pack remainders, the longest first, until too few are left to fill a sequence."""
        self.pool.sort(key=_size)
        spare = sum(map(_size, self.pool))
        while self.pool:
            tier = max(self.shortest, 1 << (self.pool[-1][0] - 1).bit_length())
            if spare < tier:
                return
            spare -= tier
            yield self._sequence(tier)

    def finish(self) -> Iterator[list[tuple]]:
        """Pack what is left into sequences of exactly filled powers of two."""
        yield from self.fill()
        spare = sum(map(_size, self.pool))
        while spare:
            tier = 1 << (spare.bit_length() - 1)
            spare -= tier
            yield self._sequence(tier)

    def _piece(self, doc_id, start, ids, doc_tokens) -> tuple:
        self.order += 1
        return len(ids), self.order, doc_id, start, ids, doc_tokens

    def _sequence(self, tier: int) -> list[tuple]:
        """One sequence: always the longest remainder that fits, else the front of the shortest."""
        pieces, gap = [], tier
        while gap:
            at = bisect_right(self.pool, gap, key=_size)
            if at:
                piece = self.pool.pop(at - 1)
            else:
                _, _, doc_id, start, ids, doc_tokens = self.pool.pop(0)
                piece = self._piece(doc_id, start, ids[:gap], doc_tokens)
                insort(self.pool, self._piece(doc_id, start + gap, ids[gap:], doc_tokens), key=_size)
            pieces.append(piece)
            gap -= piece[0]
        return pieces


def _size(piece: tuple) -> int:
    return piece[0]


def _numbered(longest: int, step_sequences: int):
    """A function that gives sequences their ids and step groups and turns them into record batches.

    Shorter sequences share a slot of the longest length with others of their tier, and each step
    group has the same number of slots. Ids start with the number of the task, so they are unique.
    """
    first = TaskContext.get().partitionId() << 33
    slots: dict[int, tuple[int, int]] = {}
    count = {"sequences": 0, "slots": 0}
    waiting: list[tuple] = []
    names = ["sequence_id", "tier", "step_group", "ids", "pieces"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(),
             pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset")]))]

    def number(sequences: Iterator[list[tuple]], last: bool = False) -> Iterator[pa.RecordBatch]:
        for pieces in sequences:
            tier = sum(map(_size, pieces))
            slot, free = slots.get(tier, (0, 0))
            if not free:
                slot, free = count["slots"], longest // tier
                count["slots"] += 1
            slots[tier] = slot, free - 1
            offset, rows = 0, []
            for length, _, doc_id, start, _, doc_tokens in pieces:
                rows.append({"doc_id": doc_id, "start": start, "length": length, "doc_tokens": doc_tokens,
                             "offset": offset})
                offset += length
            ids = np.concatenate([p[4] for p in pieces]).astype("<u4").tobytes()
            waiting.append((first + count["sequences"], tier, first + slot // step_sequences, ids, rows))
            count["sequences"] += 1
            if len(waiting) >= 1000:
                yield flush()
        if last and waiting:
            yield flush()

    def flush() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(c, k) for c, k in zip(zip(*waiting), kinds)], names)
        waiting.clear()
        return batch

    return number


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece, with the CRC-32 of its ids as they lie in the sequence."""
    return sequences.select("sequence_id", "tier", "step_group", "ids", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.start", "p.length",
        F.expr("crc32(substring(ids, int(4 * p.offset + 1), int(4 * p.length)))").alias("ids_crc32"),
        "p.doc_tokens", "sequence_id", "p.offset", "tier", "step_group")
