"""Collocations of two and three words, found by dynamic itemset counting.

Documents are dealt into shards that are scanned in a cycle. Words are counted
from the first shard on. A longer phrase becomes active as soon as both phrases
that remain without its first or its last word have reached the threshold; it is
then counted from the next shard on, for one full cycle, so every document counts
once. Lengths are thus counted side by side, and rare phrases never leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_table, store
from tessera.llm.hashing import blocks, mix, span_hashes

LONGEST = 3
SHARDS = 2
#: Occurrences from which a phrase is a candidate.
THRESHOLD = 10
#: Phrases reported for each language.
REPORTED = 2000
#: A phrase goes when a longer one around it makes up this share of its occurrences, in percent.
ABSORBED_FROM = 50

# Phrases share 2^23 places in the table of those that reached the threshold, whatever
# their number. Sharing a place can only activate a phrase for nothing.
PLACES = 1 << 23
NEVER = 255

_SEPARATES = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~(_SEPARATES | np.isin(np.arange(256), list(b" \t")))


def _word_runs(text: bytes, lang: bytes) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """A text block by block: (block, starts, ends, hashes, piece of every word, words repeated from the last block).

    ``hashes`` and ``piece`` begin with the last words of the block before, so
    that no phrase is lost where a long text is cut; starts and ends don't.
    """
    seed = np.frombuffer(hashlib.blake2b(lang, digest_size=8).digest(), np.uint64)
    before, before_piece, pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for block in blocks(text.lower()):
        b = np.frombuffer(block, np.uint8)
        inside = np.zeros(len(b) + 2, np.int8)
        inside[1:-1] = _IN_WORD[b]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        piece = np.concatenate([[0], np.cumsum(_SEPARATES[b])]) + pieces
        hashes = np.concatenate([before, mix(span_hashes(b, starts, ends) ^ seed)])
        word_piece = np.concatenate([before_piece, piece[starts]])
        yield block, starts, ends, hashes, word_piece, len(before)
        before, before_piece, pieces = hashes[1 - LONGEST :], word_piece[1 - LONGEST :], int(piece[-1])


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each batch, those of a language joined by line breaks, which no phrase crosses."""
    for batch in batches:
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            by_lang.setdefault(lang, []).append(text.as_py())
        for lang, texts in by_lang.items():
            yield lang, b"\n".join(texts)


def _count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, hash, n) over all words of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts_by_language(batches):
            for block, starts, ends, hashes, _, old in _word_runs(text, lang.encode()):
                seen, first, n = np.unique(hashes[old:], return_index=True, return_counts=True)
                words = pa.array([block[a:b] for a, b in zip(starts[first], ends[first], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), words.cast(pa.string()), pa.array(seen.view(np.int64)), pa.array(n)],
                    names=["lang", "word", "hash", "n"],
                )

    return _sum_up(docs.mapInArrow(scan, "lang string, word string, hash long, n long"), ["lang", "word", "hash"])


def _sum_up(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def _pair_place(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The place of each two-word phrase; ``_pair_place_column`` is the same for a table."""
    return (a ^ (b >> np.uint64(23))) & np.uint64(PLACES - 1)


def _pair_place_column(a: str, b: str) -> Column:
    return F.col(a).bitwiseXOR(F.shiftrightunsigned(b, 23)).bitwiseAND(F.lit(PLACES - 1))


def active_phrases(
    hashes: np.ndarray, piece: np.ndarray, old: int, reached: list[np.ndarray], step: int, shards: int
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Occurrences of active phrases, by length: the hashes of their words and the step that activated them."""
    since = reached[0][hashes & np.uint64(PLACES - 1)].astype(np.int32)
    for length in range(2, LONGEST + 1):
        if len(hashes) < length:
            return
        # A phrase waits for both phrases that are one word shorter.
        since = np.maximum(since[:-1], since[1:])
        parts = [hashes[i : len(since) + i] for i in range(length)]
        taken = (piece[: len(since)] == piece[length - 1 :]) & (since < step) & (step <= since + shards)
        taken[: max(old - length + 1, 0)] = False
        yield [part[taken] for part in parts], since[taken]
        if length == 2:
            since = reached[1][_pair_place(*parts)].astype(np.int32)


def _count_active(docs: DataFrame, reached: list[np.ndarray], step: int, shards: int) -> DataFrame:
    """(a, b, c, since, n) over the active phrases of ``docs``; c is 0 in phrases of two words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts_by_language(batches):
            for _, _, _, hashes, piece, old in _word_runs(text, lang.encode()):
                for parts, since in active_phrases(hashes, piece, old, reached, step, shards):
                    parts += [np.zeros(len(since), np.uint64)] * (LONGEST - len(parts))
                    arrays = [pa.array(part.view(np.int64)) for part in parts]
                    yield pa.RecordBatch.from_arrays([*arrays, pa.array(since)], names=["a", "b", "c", "since"])

    rows = docs.mapInArrow(scan, "a long, b long, c long, since int")
    return rows.groupBy("a", "b", "c", "since").agg(F.count(F.lit(1)).alias("n"))


def _mark_reached(frequent: DataFrame, place: Column, table: np.ndarray, step: int) -> bool:
    """Enter ``step`` for all places first reached now; whether there were any.

    The driver receives bits of 64 places a row, at most a megabyte in all.
    """
    bits = (
        frequent.select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(PLACES // 64, np.int64)
    words[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    new = np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool) & (table == NEVER)
    table[new] = step
    return bool(new.any())


def count_phrases(docs: DataFrame, threshold: int = THRESHOLD, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """All words (lang, word, hash, n), and the phrases of two and three words found at least ``threshold`` times.

    ``docs`` has doc_id, lang and text. The phrases have the hashes of their
    words (a, b, c; c is 0 in shorter ones) and n, their number of occurrences.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        "text",
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"),
    ).filter("text is not null")
    reached = [np.full(PLACES, NEVER, np.uint8) for _ in range(LONGEST - 1)]
    words = phrases = None
    keys = ["a", "b", "c", "since"]
    step = last = 0
    while step <= last + shards:
        shard = texts.filter(F.col("shard") == step % shards).select("lang", "text")
        news = False
        if step < shards:
            counted = _count_words(shard)
            words = store(counted if words is None else _sum_up(words.unionByName(counted), ["lang", "word", "hash"]), "words")
            place = F.col("hash").bitwiseAND(F.lit(PLACES - 1))
            news |= _mark_reached(words.filter(F.col("n") >= threshold), place, reached[0], step)
        if step:
            counted = _count_active(shard, reached, step, shards)
            total = counted if phrases is None else _sum_up(phrases.unionByName(counted), keys)
            # Phrases that completed their cycle below the threshold are done with.
            phrases = store(total.filter((F.col("n") >= threshold) | (F.col("since") + shards > step)), "phrases")
            pairs = phrases.filter((F.col("n") >= threshold) & (F.col("c") == 0))
            news |= _mark_reached(pairs, _pair_place_column("a", "b"), reached[1], step)
        if news:
            last = step
        step += 1
    return words, phrases.filter(F.col("n") >= threshold).drop("since")


def _score(whole: str, first: str, rest: str) -> Column:
    """1,000,000 * whole^2 / (first * rest), rounded down, in exact whole numbers."""
    a, x, y = (f"cast({c} as decimal(16, 0))" for c in (whole, first, rest))
    return F.expr(f"cast(({a} * {a} * 1000000) div ({x} * {y}) as long)")


def collocations(docs: DataFrame, threshold: int = THRESHOLD, reported: int = REPORTED) -> DataFrame:
    """The best-tied phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase is cut where its score a^2 / (l * r) is lowest: ``a`` counts the
    phrase, ``l`` and ``r`` its two parts and ``n`` all words of the language.
    Phrases that mostly occur inside one longer phrase are left out. Letters
    A-Z are lower-cased; a phrase never crosses punctuation or a line break.
    Null texts are empty, a null language is ``und``, and repeated rows count
    again. Without any words the result is empty.

    Phrases are compared by 64-bit hashes of their words. Counts up to 10^15 are exact.
    """
    words, phrases = count_phrases(docs, threshold)
    frequent = store(words.filter(F.col("n") >= threshold), "frequent-words")
    pairs = phrases.filter("c = 0").select("a", "b", F.col("n").alias("ab"))
    triples = phrases.filter("c != 0").select("a", "b", "c", F.col("n").alias("abc"))

    def word(name: str) -> DataFrame:
        columns = [F.col("hash").alias(name), F.col("word").alias(f"word_{name}"), F.col("n").alias(f"n_{name}")]
        return frequent.select(*columns, *(["lang"] if name == "a" else []))

    around = (
        triples.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair"), "abc")
        .groupBy("pair.a", "pair.b")
        .agg(F.max("abc").alias("longer"))
    )
    two = (
        pairs.join(around, ["a", "b"], "left")
        .filter(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_FROM * F.col("ab")))
        .join(word("a"), "a")
        .join(word("b"), "b")
        .select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("ab").alias("a"), F.col("n_a").alias("l"), F.col("n_b").alias("r"))
        .withColumn("score", _score("a", "l", "r"))
    )
    cuts = (
        triples.join(pairs, ["a", "b"])
        .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("ab").alias("bc")), ["b", "c"])
        .join(word("a"), "a")
        .join(word("b"), "b")
        .join(word("c"), "c")
        .withColumns({"first_cut": _score("abc", "n_a", "bc"), "second_cut": _score("abc", "ab", "n_c")})
    )
    earlier = F.col("first_cut") <= F.col("second_cut")
    three = cuts.select(
        "lang",
        F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"),
        F.col("abc").alias("a"),
        F.when(earlier, F.col("n_a")).otherwise(F.col("ab")).alias("l"),
        F.when(earlier, F.col("bc")).otherwise(F.col("n_c")).alias("r"),
        F.least("first_cut", "second_cut").alias("score"),
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= reported)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of the table ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
