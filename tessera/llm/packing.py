"""Pack tokenised documents into fixed-length training sequences by their length histogram.

Shortest-pack-first: piece lengths are placed from the longest to the shortest,
each time into the packs that are emptiest so far. Equal packs are one pattern
with a count, so the work depends on the number of different lengths, not on
the number of documents. Documents then find their place by their rank among
the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import number_within, read_table, store
from tessera.llm.word_tokens import word_tokens

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """doc_id, start, length, ids_crc32 and doc_tokens of pieces of at most ``size`` tokens.

    A document is cut at multiples of ``size``; an end-of-document id follows
    its text, so an empty or null text is one piece of one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokens.encode(text.as_py() or "") + end_id.to_bytes(4, "little")
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    rows.append((doc_id.as_py(), start, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else [[]] * 5)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    )


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns (number of packs, [(length, copies in each pack), ...]) that hold all pieces exactly once."""
    by_space: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max(by_space, default=0)
            packs, content = by_space[space].pop() if space >= length else (left, [])
            if space < length:
                space = size
            elif not by_space[space]:
                del by_space[space]
            copies = min(space // length, left)
            used = min(packs, left // copies)
            if content and used < packs:
                by_space[space].append((packs - used, content))
            by_space[space - copies * length].append((used, [*content, (length, copies)]))
            left -= used * copies
    return [pattern for space in sorted(by_space) for pattern in by_space[space]]


def places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, list[tuple[int, int, int, int]]]]:
    """For each length, where its pieces go: (first rank, first sequence, copies per sequence, offset)."""
    ranks: dict[int, int] = defaultdict(int)
    found = defaultdict(list)
    sequence = 0
    for packs, content in patterns:
        offset = 0
        for length, copies in content:
            found[length].append((ranks[length], sequence, copies, offset))
            ranks[length] += packs * copies
            offset += length * copies
        sequence += packs
    return list(found.items())


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """The place of every piece of every document: sequence_id and offset, both from 0 without gaps.

    At most ``size`` different lengths and their counts reach the process that
    makes the patterns.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = store(tokenized_pieces(docs, path, size, end_id), "packing-pieces")
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    table = docs.sparkSession.createDataFrame(
        places(pack_histogram(counts, size)),
        "length long, places array<struct<rank: long, sequence: long, copies: long, offset: long>>",
    )
    ranked = number_within(pieces, ["length"], ["doc_id", "start", "ids_crc32"], "rank")
    place = F.element_at(F.filter("places", lambda p: p["rank"] <= F.col("rank")), -1)
    return (
        ranked.join(F.broadcast(table), "length")
        .withColumn("place", place)
        .withColumn("nth", F.col("rank") - F.col("place.rank"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            (F.col("place.sequence") + F.floor(F.col("nth") / F.col("place.copies"))).alias("sequence_id"),
            (F.col("place.offset") + F.col("nth") % F.col("place.copies") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
