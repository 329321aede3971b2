"""Packing documents into rows of one fixed length, best fit first, as binary id matrices.

Within a batch the longest pieces are placed first, each into the row it fills best. Open rows are
counted by free space in a segment tree, which finds the tightest row in a dozen steps however
many rows are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tokens import END_OF_DOCUMENT, encoder, tokenizer_file

ROW_TOKENS = 2048
BATCH_TOKENS = 8_000_000
SCHEMA = ("row_id long, ids binary, cumulative_lengths array<int>, position_ids binary, "
          "doc_ids array<long>, doc_starts array<long>")


class FreeSpace:
    """Open rows by free space; `take` finds the row with the least space that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (row, its space), or None if no open row has enough."""
        node = self.leaves + needed
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        space = node - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space

    def _change(self, space: int, by: int) -> None:
        node = self.leaves + space
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of indexes into ``lengths``, none of which exceeds ``capacity``: best fit decreasing."""
    rows: list[list[int]] = []
    space = FreeSpace(capacity)
    for k in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = space.take(lengths[k])
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        row, free = found
        rows[row].append(k)
        if free > lengths[k]:
            space.add(row, free - lengths[k])
    return rows


def pack_rows(documents: DataFrame, tokenizer: str | None = None, row_tokens: int = ROW_TOKENS,
              pad_id: int = 0, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Pack all documents into rows of ``row_tokens`` ids; every token lands in exactly one row.

    Returns one row per packed row: row_id; ids and position_ids, little-endian unsigned 32-bit
    arrays of exactly ``row_tokens`` entries, padded with ``pad_id`` and 0; cumulative_lengths,
    which starts with 0 and gives the end of each segment; and each segment's doc_id and the number
    of its document's tokens before it. Positions start from 0 in each segment.

    Documents longer than a row are split into full rows and a remainder. A document ends with one
    end-of-document id, which is all that a null or empty text gives. Repeated rows are packed as
    often as they occur, a null doc_id stays null and an empty table gives no rows. Each task packs
    what it reads, in batches of at least ``batch_tokens`` tokens, so nothing is shuffled and memory
    is bounded. Only doc_id and text are read.
    """
    path = tokenizer_file(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_id = encoder(path), TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), END_OF_DOCUMENT)
                held += [(doc_id, k, ids[k:k + row_tokens]) for k in range(0, len(ids), row_tokens)]
                tokens += len(ids)
                if tokens >= batch_tokens:
                    yield from _rows(held, row_tokens, pad_id, next_id)
                    next_id, held, tokens = next_id + len(held), [], 0
        yield from _rows(held, row_tokens, pad_id, next_id)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, SCHEMA)


def _rows(pieces: list[tuple], row_tokens: int, pad_id: int, next_id: int) -> Iterator[pa.RecordBatch]:
    rows = best_fit([len(ids) for _, _, ids in pieces], row_tokens)
    for first in range(0, len(rows), 1000):
        out: dict[str, list] = {name.split(" ")[0]: [] for name in SCHEMA.split(", ")}
        for number, row in enumerate(rows[first:first + 1000], start=next_id + first):
            segments = [pieces[k] for k in row]
            ends = np.cumsum([0] + [len(ids) for _, _, ids in segments])
            matrix = np.full(row_tokens, pad_id, "<u4")
            positions = np.zeros(row_tokens, "<u4")
            for (_, _, ids), start, end in zip(segments, ends, ends[1:]):
                matrix[start:end] = ids
                positions[start:end] = np.arange(end - start)
            for name, value in zip(out, (number, matrix.tobytes(), ends.tolist(), positions.tobytes(),
                                         [d for d, _, _ in segments], [s for _, s, _ in segments])):
                out[name].append(value)
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(out.values(), kinds)], list(out))
