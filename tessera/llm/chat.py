"""Conversations as training text, with a loss mask that covers exactly the assistant's words.

A conversation is rendered whole and encoded once; the tokenizer's character
offsets are then matched with the sorted spans of the assistant's turns by
binary search. The template's marks are special tokens, so no token can reach
from a mark into a text.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
TRAINED_ROLE = "assistant"
TOKENIZER_FILE = "byte_bpe_50k.json"


def escape(text: str) -> str:
    """Make sure that a text holds no template mark: one backslash more after every ``<`` that a ``|`` follows."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The conversation as one text, and the (start, end) spans of the assistant's words in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    turns = [turn.removeprefix(TURN).split(SAYS) for turn in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens (start, end) lie in one of the sorted spans."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), bool)
    turn = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    return (turn >= 0) & (offsets[:, 0] < spans[np.maximum(turn, 0), 1])


def masked_texts(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the mask, one for each unbroken stretch of characters.

    Tokens may share a character whose bytes they divide; it counts once.
    """
    steps = np.zeros(len(formatted) + 2, np.int64)
    np.add.at(steps, offsets[mask, 0] + 1, 1)
    np.add.at(steps, offsets[mask, 1] + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0))
    return [unescape(formatted[a:b]) for a, b in zip(edges[::2], edges[1::2], strict=True)]


@functools.cache
def chat_tokenizer(path: str):
    """The byte-level tokenizer at ``path`` with the template's marks as special tokens."""
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in (TURN, SAYS, END)])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, text, ids, offsets (start and end of every token in turn) and loss.

    ``turns`` has conv_id, turn, role and text. Rows are ordered by turn, then
    role and text, nulls first; every row counts, repeated ones too. Null roles
    and texts are empty. A conversation is the unit of training and is
    assembled in one task.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(path)
        for batch in batches:
            rows = []
            for conv_id, said in zip(batch["conv_id"], batch["turns"], strict=True):
                text, spans = render([(t["role"] or "", t["text"] or "") for t in said.as_py()])
                encoded = tokenizer.encode(text, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                rows.append((conv_id.as_py(), text, encoded.ids, offsets.ravel(), loss_mask(offsets, spans)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.bool_())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                names=["conv_id", "text", "ids", "offsets", "loss"],
            )

    return whole.select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        encode, "conv_id long, text string, ids array<int>, offsets array<int>, loss array<boolean>"
    )


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: their turns, and what lies under the loss mask."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = parse(row["text"])
                offsets = np.array(row["offsets"], np.int64).reshape(-1, 2)
                trained = "".join(masked_texts(row["text"], offsets, np.array(row["loss"], bool)))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), digest(said), len(trained), digest(trained), len(row["text"])))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return formatted.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
