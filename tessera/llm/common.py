"""Helpers shared by the corpus operators: reading tables, stored intermediates and distributed numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor never repeats the steps before, and
    lets several branches of a plan read the same rows. The file size tells
    Spark whether the table is small enough to broadcast.
    """
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_bounded(stored: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most ``max_rows`` rows; else joins shuffle."""
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: a gapless number from 0 for the rows of each group.

    Each group is dealt to ``buckets`` hash buckets by its ``order`` columns;
    rows are numbered inside a bucket and shifted by the rows of the buckets
    before it, so that no task ever holds a whole group. The numbering depends
    on the values alone. ``df`` is read twice: store it first if it is costly.
    Groups must not be null. A column called ``name`` is replaced.
    """
    rows = df.drop(name).withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*groups, "__bucket"]
    earlier = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(*keys, F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("__inside", inside)
        .join(before, keys)
        .withColumn(name, F.col("__before") + F.col("__inside") - 1)
        .drop("__bucket", "__inside", "__before")
    )
