"""Conversations as training windows of a bounded number of tokens, cut between turns.

A running sum of turn tokens decides how many turns a window takes. A later window starts with the
system turn and a few of the latest turns again, as context; only turns that are new in a window
count for the loss, so each assistant text is learned once.

Each turn is written as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``. Inside
roles and texts ``<|`` becomes ``<\\|``, and one backslash is added to any that already stand
between ``<`` and ``|``, so control strings in a text cannot end a turn and can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tokens import encoder, tokenizer_file

START, END = "<|im_start|>", "<|im_end|>"
MAX_TOKENS = 2048
HISTORY_TURNS = 2
HISTORY_SHARE = 4
SCHEMA = ("conv_id long, window long, text string, n_tokens long, n_repeated int, "
          "loss_spans array<struct<start: int, end: int>>")

_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>", re.DOTALL)


def escape(text: str) -> str:
    """The text without any control string; `unescape` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_windows(conversations: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS,
                   history_turns: int = HISTORY_TURNS) -> DataFrame:
    """Windows of all conversations, one row each, ordered within a conversation.

    Returns conv_id, window (from 0), text, n_tokens, n_repeated (turns at the start that earlier
    windows hold already) and loss_spans, the places in text of the new assistant texts.

    Turns are ordered by turn, then role and text, nulls first; repeated rows are turns like any
    other. A null text or role is empty; line feeds in a role become spaces. Rows without a conv_id
    form one conversation. A window exceeds ``max_tokens`` only if one turn with the system turn
    does. The repeated history takes at most a quarter of ``max_tokens``. The turns of a
    conversation pass through one task in order, one at a time, so its length is not limited by
    memory. Only conv_id, turn, role and text are read.
    """
    path = tokenizer_file(tokenizer)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, current = encoder(path), None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if current is None or current.conv_id != conv_id:
                    done += current.close() if current else []
                    current = _Conversation(conv_id, max_tokens, history_turns)
                role, text = escape((role or "").replace("\n", " ")), escape(text or "")
                done += current.add(role, text, len(encode(f"{START}{role}\n{text}{END}\n")))
            yield _batch(done)
        if current:
            yield _batch(current.close())

    return (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(windows, SCHEMA))


class _Conversation:
    """The open window of one conversation; a turn is (role, text, tokens)."""

    def __init__(self, conv_id: int | None, max_tokens: int, history_turns: int):
        self.conv_id, self.max_tokens, self.history_turns = conv_id, max_tokens, history_turns
        self.system: list[tuple] = []
        self.turns: list[tuple] = []
        self.repeated = self.number = self.tokens = 0

    def add(self, role: str, text: str, tokens: int) -> list[tuple]:
        done = []
        if len(self.turns) > self.repeated and self.tokens + tokens > self.max_tokens:
            done = self.close()
            self._carry_on(tokens)
        if role == "system" and not self.system and not self.number:
            self.system = [(role, text, tokens)]
        self.turns.append((role, text, tokens))
        self.tokens += tokens
        return done

    def _carry_on(self, needed: int) -> None:
        """Open the next window with the system turn and as much history as there is room for."""
        room = min(self.max_tokens // HISTORY_SHARE,
                   self.max_tokens - needed - sum(t[2] for t in self.system))
        history: list[tuple] = []
        for turn in reversed(self.turns[-self.history_turns:] if self.history_turns else []):
            room -= turn[2]
            if room < 0 or any(turn is s for s in self.system):
                break
            history.insert(0, turn)
        self.turns = self.system + history
        self.repeated, self.tokens = len(self.turns), sum(t[2] for t in self.turns)
        self.number += 1

    def close(self) -> list[tuple]:
        parts, spans, at = [], [], 0
        for k, (role, text, _) in enumerate(self.turns):
            head = f"{START}{role}\n"
            if role == "assistant" and k >= self.repeated:
                spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts.append(f"{head}{text}{END}\n")
            at += len(parts[-1])
        return [(self.conv_id, self.number, "".join(parts), self.tokens, self.repeated, spans)]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(),
             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                           ["conv_id", "window", "text", "n_tokens", "n_repeated", "loss_spans"])


def read_turns(text: str, skip: int = 0) -> list[tuple[str, str]]:
    """The (role, text) turns of a window's text after the first ``skip``."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text)][skip:]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back: per conversation its turns and its loss text as counts and SHA-256 digests.

    ``windows`` must be the direct result of `format_windows`, whose order it relies on.
    turns_sha256 covers role, line feed, text and line feed of each turn; loss_sha256 the text under
    the loss spans, without escapes.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: dict | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current["conv_id"] != row["conv_id"]:
                    done += [current] if current else []
                    current = {"conv_id": row["conv_id"], "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0,
                               "loss": hashlib.sha256(), "formatted_chars": 0}
                for role, text in read_turns(row["text"], row["n_repeated"]):
                    current["n_turns"] += 1
                    current["turns"].update(f"{role}\n{text}\n".encode())
                for span in row["loss_spans"]:
                    text = unescape(row["text"][span["start"]:span["end"]])
                    current["loss_chars"] += len(text)
                    current["loss"].update(text.encode())
                current["formatted_chars"] += len(row["text"])
            yield result(done)
        yield result([current] if current else [])

    def result(rows: list[dict]) -> pa.RecordBatch:
        columns = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns": pa.string(), "loss_chars": pa.int64(),
                   "loss": pa.string(), "formatted_chars": pa.int64()}
        return pa.record_batch([pa.array([r[c].hexdigest() if kind == pa.string() else r[c] for r in rows], kind)
                                for c, kind in columns.items()],
                               ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return windows.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
