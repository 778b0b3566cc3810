"""Rendezvous sharding: a record's key and the shards' weights alone decide where it goes.

Every shard draws a score for a key from a hash of both, and the best score
wins. A new shard can only win keys for itself, so growing from n to n + 1
equal shards moves about one record in n + 1 and leaves every other in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import number_within, read_table

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins ``key``.

    Shard i receives a share of the keys proportional to ``weights[i]``: its
    score is an exponential draw with that rate, and the smallest score wins.
    A null key counts as one more key, so all null keys share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def draw(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) * 2.0**-53
        return F.struct((-F.log(uniform) / weight).alias("score"), shard.alias("shard"))

    draws = F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw)
    return F.array_min(draws)["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard of mean weight) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Rows with equal
    keys share a shard. Columns of these names are replaced; an empty table
    gives no rows.
    """
    grown = [*weights, sum(weights) / len(weights)]
    placed = df.withColumns(
        {"shard": rendezvous_shard(F.col(key), weights), "grown_shard": rendezvous_shard(F.col(key), grown)}
    )
    others = sorted(c for c in df.columns if c not in (key, "shard", "grown_shard", "slot"))
    return number_within(placed, ["shard"], [key, *others], "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 40 equal shards, with their size and text checksum.

    A null text has a null checksum and the size of an empty record.
    """
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(documents, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
