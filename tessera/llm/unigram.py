"""SentencePiece-style encoding by the most probable segmentation, and its exact inverse.

Pieces with log probabilities lie in a double-array trie. The Viterbi algorithm
finds the best way to cut a text into pieces; characters that no piece covers
become byte pieces, so that every text can be decoded without loss.
"""

from __future__ import annotations

import functools
import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.llm.word_tokens import text_blocks

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
#: Log probability that a character spelled in bytes loses against the rarest piece.
BYTE_PENALTY = 10.0
REMEMBERED = 400_000
# No piece continues after a letter with a space, and none holds a line break:
# the best segmentation of a text is that of these parts.
_PARTS = re.compile(r"\n| *[^ \n]+| +")


class DoubleArrayTrie:
    """Prefix search over byte strings: the child of node n for byte b is base[n] + b, if its check is n."""

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        size = len(children) * 2 + 512
        self.base, self.check, self.value = array("i", [0] * size), array("i", [-1] * size), array("i", [-1] * size)
        self.check[0] = 0
        # Nodes with one child fill gaps from the left; the others move on to the right, which keeps building fast.
        waiting, free, right = [(0, 0)], 256, 1
        for node, slot in waiting:
            kids = children[node]
            self.value[slot] = values[node]
            if not kids:
                continue
            self._reserve(free + 512)
            while self.check[free] >= 0:
                free += 1
                self._reserve(free + 512)
            base = free - min(kids) if len(kids) == 1 else right
            while any(self.check[base + byte] >= 0 for byte in kids):
                base += 1
                self._reserve(base + 512)
            right = right if len(kids) == 1 else base
            self.base[slot] = base
            for byte, child in kids.items():
                self.check[base + byte] = slot
                waiting.append((child, base + byte))

    def _reserve(self, size: int) -> None:
        while len(self.check) < size:
            self.base.extend([0] * 4096)
            self.check.extend([-1] * 4096)
            self.value.extend([-1] * 4096)


class Unigram(dict):
    """Encoder and decoder; as a dict it remembers the ids of text parts as packed 32-bit integers."""

    def __init__(self, pieces: list[str], log_scores: list[float], byte_ids: list[int]):
        """``log_scores`` are NaN for control and byte pieces, which take no part in the search."""
        super().__init__()
        self.bytes_of = [piece.replace(MARKER, " ").encode() for piece in pieces]
        for byte, piece_id in enumerate(byte_ids):
            self.bytes_of[piece_id] = bytes([byte])
        self.byte_ids = byte_ids
        self.scores = log_scores
        self.unknown = min((s for s in log_scores if not math.isnan(s)), default=0.0) - BYTE_PENALTY
        self.trie = DoubleArrayTrie({self.bytes_of[i]: i for i, s in enumerate(log_scores) if not math.isnan(s)})

    def segment(self, text: str) -> list[int]:
        """The piece ids of the most probable segmentation; of equal ones, that with the longest last piece."""
        data = text.encode("utf-8", "surrogatepass")
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        best = [0.0] + [-math.inf] * len(data)
        last = [(0, -1)] * (len(data) + 1)
        for start in range(len(data)):
            so_far = best[start]
            if so_far == -math.inf:
                continue
            node = 0
            for at in range(start, len(data)):
                child = base[node] + data[at]
                if check[child] != node or not child:
                    break
                node = child
                piece = value[node]
                if piece >= 0 and so_far + scores[piece] > best[at + 1]:
                    best[at + 1], last[at + 1] = so_far + scores[piece], (start, piece)
            first = data[start]
            end = start + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            if so_far + self.unknown > best[end]:
                best[end], last[end] = so_far + self.unknown, (start, -1)
        ids, at = [], len(data)
        while at:
            start, piece = last[at]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(data[start:at])]
            at = start
        return ids[::-1]

    def __missing__(self, part: str) -> bytes:
        ids = array("i", self.segment(part)).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(part) < 100:
            self[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, which is read with a space in front, as the pieces of first words expect."""
        if not text:
            return np.empty(0, np.int32)
        return np.frombuffer(b"".join([self[p] for block in text_blocks(" " + text) for p in _PARTS.findall(block)]), np.int32)

    def decode(self, ids) -> str:
        """The text of piece ids: markers become spaces, and the one in front goes."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@functools.cache
def load_unigram(path: str) -> Unigram:
    """The pieces of a SentencePiece model file, kept by each Python worker.

    The file orders its pieces by frequency but gives no probabilities; by
    Zipf's law the piece of rank r has one proportional to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    normal = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(size)]
    total = math.log(sum(1 / rank for rank in range(1, sum(normal) + 1)))
    ranks = np.cumsum(normal)
    scores = [-math.log(ranks[i]) - total if normal[i] else math.nan for i in range(size)]
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    return Unigram([model.id_to_piece(i) for i in range(size)], scores, byte_ids)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, ids, n_ids, and whether decoding the ids gave the text back; null texts count as empty."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigram = load_unigram(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [text or "" for text in part["text"].to_pylist()]
                ids = [unigram.encode(text) for text in texts]
                exact = [unigram.decode(i.tolist()) == text for i, text in zip(ids, texts, strict=True)]
                sizes = np.array([len(i) for i in ids])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))), pa.array(sizes), pa.array(exact)],
                    names=["doc_id", "ids", "n_ids", "exact"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_ids long, exact boolean"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_texts(read_table(spark, tables_dir, "documents"))
