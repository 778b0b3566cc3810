"""Near-duplicate documents by a T-occurrence search over inverted lists of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold, so they share at least T = 80 % of the larger set. Following
DivideSkip, a document's lists are divided: up to T - 1 of the longest are
skipped at first, and a partner must then occur in one of the short lists that
remain. The short lists are merged by Spark's sorted shuffle; the shingles of
a candidate are probed by binary search in the other document's sorted set.

Most documents have no partner, and finding that out is made cheap. Their
shingles in hash order are sampled first: linked documents must share a known
number of sampled shingles, so a document with too few shingles in common with
anybody is dismissed before its full set is ever looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tessera.llm.common import broadcast_if_bounded, read_table, store
from tessera.llm.components import connected_components
from tessera.llm.hashing import shingles, word_hashes

WORDS = 5
PERCENT = 80
#: Percent of a set that linked documents must share inside the sample, in the first and second sifting.
FIRST_MARGIN, SECOND_MARGIN = 5, 30
#: 64-bit words of a set's parity bits.
PARITY_WORDS = 16


def required(n: Column) -> Column:
    """T: shingles that a set of ``n`` shares with any partner at least."""
    return F.ceil(n * PERCENT / 100.0).cast("int")


def margin(n: Column, percent: int) -> Column:
    """Sampled shingles that two linked sets share, if ``n`` is the size of the smaller one."""
    return (F.floor(n * percent / 100.0) + 1).cast("int")


def sample_size(n: Column, percent: int) -> Column:
    """How many of its first shingles in hash order a set of ``n`` must contribute for that."""
    return F.least(n, n - required(n) + margin(n, percent)).cast("int")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n (set size), digest of the set, and the set as sorted 64-bit hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(word_hashes((t.as_py() or "").encode("utf-8", "replace").lower()), WORDS) for t in batch["text"]]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
            digests = [int(np.bitwise_xor.reduce(s * np.int64(2 * len(s) + 1))) if len(s) else None for s in found]
            values = np.concatenate(found) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(offsets)),
                    pa.array(digests, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(values)),
                ],
                names=["doc_id", "n", "digest", "shingles"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sets, "doc_id long, n int, digest long, shingles array<long>"
    )


def short_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n, common, shingle): the short lists of every document that can still have a partner.

    A list's length is the number of sets that hold its shingle. A document
    stays if enough of its sampled shingles occur elsewhere too, and keeps
    what its longest lists leave over; any two linked documents keep a list in
    common. ``common`` is the mean length of a document's lists: large for a text
    that many others were made from.
    """
    sampled = sets.select(
        "doc_id", "n", F.explode(F.slice("shingles", 1, F.greatest(sample_size(F.col("n"), percent), F.lit(1)))).alias("shingle")
    )
    lists = (
        sampled.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("length"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
        .select("shingle", "length")
    )
    shared = margin(required(F.col("n")), percent)
    alone = sample_size(F.col("n"), percent) - F.size("lists")
    return (
        sampled.join(lists, "shingle")
        .groupBy("doc_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("length", "shingle"))).alias("lists"), F.sum("length").alias("total"))
        .filter(F.size("lists") >= shared)
        .select(
            "doc_id",
            "n",
            (F.col("total") / F.col("n")).alias("common"),
            F.explode(F.slice("lists", 1, sample_size(F.col("n"), percent) - shared + 1 - alone)).alias("list"),
        )
        .select("doc_id", "n", "common", F.col("list.shingle").alias("shingle"))
    )


@F.pandas_udf(LongType())
def probe(left, right):
    """Size of the intersection of sorted sets: the smaller one's members are searched in the larger."""
    import pandas as pd

    def common(a: np.ndarray, b: np.ndarray) -> int:
        few, many = (a, b) if len(a) < len(b) else (b, a)
        places = np.searchsorted(many, few)
        return int((many[np.minimum(places, len(many) - 1)] == few).sum())

    return pd.Series([common(a, b) for a, b in zip(left, right, strict=True)], dtype="int64")


@F.pandas_udf(ArrayType(LongType()))
def parity(sets):
    """For each of many bits, whether an odd number of the set's members hash to it."""
    import pandas as pd

    def bits(members: np.ndarray) -> np.ndarray:
        odd = np.bincount(members & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    return pd.Series([bits(members) for members in sets], dtype=object)


def not_too_different(a: str, b: str) -> Column:
    """False only for sets that can't be linked, told from their sizes and parity bits.

    Sets differ in at least as many members as their parity bits differ, and
    linked ones in no more than a ninth of both sizes.
    """
    differing = sum((F.bit_count(F.get(f"parity_{a}", F.lit(i)).bitwiseXOR(F.get(f"parity_{b}", F.lit(i)))) for i in range(PARITY_WORDS)), F.lit(0))
    return differing * (100 + PERCENT) <= (F.col(f"n_{a}") + F.col(f"n_{b}")) * (100 - PERCENT)


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets are similar enough."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"set_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", probe("set_a", "set_b"))
    return both.filter(100 * F.col("common") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def similar_size(a: str, b: str) -> Column:
    """Sets of too different size can't reach the threshold."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) of every row.

    ``docs`` has doc_id (integer) and text. Null and blank texts have no
    shingles and link with nothing. Rows that share a doc_id are one document
    with several texts; a row with a null doc_id has a null component unless an
    equal text has an id. Of equal sets only one takes part in the search.
    """
    sampled = store(
        shingle_sets(docs).withColumn("shingles", F.slice("shingles", 1, F.greatest(sample_size(F.col("n"), FIRST_MARGIN), F.lit(1)))),
        "shingle-samples",
    )
    copies = sampled.groupBy("digest", "n").agg(F.min("doc_id").alias("leader")).filter("digest is not null")
    leaders = store(copies, "shingle-copies")

    suspects = short_lists(sampled, FIRST_MARGIN).select("doc_id").distinct()
    suspects = store(suspects.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi"), "suspects")
    sets = store(shingle_sets(docs.join(broadcast_if_bounded(suspects), "doc_id", "left_semi")), "shingle-sets")
    lists = store(short_lists(sets, SECOND_MARGIN), "short-lists")

    # Every document is compared with the most common text of each of its short lists ...
    heads = lists.groupBy("shingle").agg(F.max(F.struct("common", "doc_id", "n")).alias("head"))
    stars = (
        lists.join(heads, "shingle")
        .filter((F.col("doc_id") != F.col("head.doc_id")) & similar_size("n", "head.n"))
        .select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b"))
        .distinct()
    )
    links = store(linked(stars, sets), "near-links")
    groups = store(connected_components(links), "near-groups")

    # ... and then only with those that are not connected to it yet.
    known = groups.select(F.col("node").alias("doc_id"), "component")
    placed = lists.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("shingle")
    placed = store(placed.join(split, "shingle", "left_semi"), "open-lists")
    open_sets = sets.join(placed.select("doc_id").distinct(), "doc_id", "left_semi")
    placed = placed.join(open_sets.select("doc_id", parity("shingles").alias("parity")), "doc_id")
    left, right = (placed.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n", "component", "parity")]) for s in "ab")
    rest = (
        left.join(right, "shingle")
        .filter((F.col("component_a") < F.col("component_b")) & similar_size("n_a", "n_b") & not_too_different("a", "b"))
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
        .distinct()
    )
    more = store(linked(rest, sets), "near-links")
    groups = connected_components(links.unionByName(more)) if more.take(1) else groups

    return (
        sampled.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "digest", "n")
        .join(leaders, ["digest", "n"], "left")
        .join(groups.select(F.col("node").alias("leader"), "component"), "leader", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "leader", "doc_id").alias("component_id"))
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Drop every document that is not the first of its group of near duplicates."""
    groups = near_duplicate_groups(docs)
    others = store(groups.filter("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(broadcast_if_bounded(others), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
