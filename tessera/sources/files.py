"""Writers and readers of the job outputs: annual tiles, partitioned raw tiles, summary CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANNUAL_TILES = T.StructType(
    [
        T.StructField("quadkey", T.StringType()),
        T.StructField("avg_d_kbps", T.DoubleType()),
        T.StructField("avg_u_kbps", T.DoubleType()),
        T.StructField("avg_lat_ms", T.DoubleType()),
        T.StructField("tests", T.LongType()),
        T.StructField("devices", T.LongType()),
        T.StructField("pop_2020", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("d_type", T.StringType()),
        T.StructField("zoom", T.IntegerType()),
    ]
)

TYPED_TILES = T.StructType(
    [
        T.StructField("quadkey", T.StringType()),
        T.StructField("avg_d_kbps", T.DoubleType()),
        T.StructField("avg_u_kbps", T.DoubleType()),
        T.StructField("avg_lat_ms", T.DoubleType()),
        T.StructField("tests", T.LongType()),
        T.StructField("devices", T.LongType()),
        T.StructField("d_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)

SUMMARY = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("avg_d_mbps", T.DoubleType()),
        T.StructField("avg_d_mbps_w", T.DoubleType()),
        T.StructField("k_tests", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("d_type", T.StringType()),
    ]
)

ANNUAL_PARTITIONS = ("d_type", "year", "zoom")
TILE_PARTITIONS = ("d_type", "year", "quarter")


def _balanced(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows grouped by output partition in evenly sized tasks, when adaptive execution is on.

    The ``rebalance`` hint lets adaptive execution split a large output
    partition over several tasks and merge small ones, so each folder gets a
    few well-sized files instead of one file per upstream task. Without
    adaptive execution the hint would become a plain repartition by a dozen
    values, so the rows are then written as they are.
    """
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    return df.hint("rebalance", *columns) if adaptive else df


def write_annual_tiles(df: DataFrame, path: str) -> None:
    """Gzip Parquet partitioned by d_type, year and zoom.

    Dynamic partition overwrite replaces only the partitions present in
    ``df``; other years and types already under ``path`` stay as they are.
    There is no plain repartition by the partition columns: with only a dozen
    year-type values that would funnel all rows through a dozen tasks; the
    rebalance hint lets adaptive execution size the writing tasks instead.
    """
    (
        _balanced(df, ANNUAL_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*ANNUAL_PARTITIONS)
        .parquet(path)
    )


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, folders: Iterable[dict[str, object]]) -> None:
    """Leave the given partitions of the Parquet table at ``path`` without rows.

    A dynamic overwrite replaces only partitions that get rows, so those that
    lost their last row are overwritten one by one. ``folders`` maps partition
    columns, from the outermost, to values.
    """
    for folder in folders:
        columns = T.StructType([f for f in schema.fields if f.name not in folder])
        place = "/".join(f"{column}={value}" for column, value in folder.items())
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{place}")


def scan_annual_tiles(
    spark: SparkSession,
    path: str,
    years: Iterable[int] | None = None,
    d_types: Iterable[str] | None = None,
    zoom: int | None = 13,
) -> DataFrame:
    """Read annual tiles back; the year, type and zoom filters prune partitions."""
    df = spark.read.schema(ANNUAL_TILES).parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    if d_types is not None:
        df = df.where(F.col("d_type").isin(list(d_types)))
    if zoom is not None:
        df = df.where(F.col("zoom") == F.lit(int(zoom)))
    return df.select([f.name for f in ANNUAL_TILES.fields])


def write_partitioned_tiles(df: DataFrame, path: str) -> None:
    """Typed quarterly tiles as Parquet folders ``d_type=/year=/quarter=``."""
    (
        _balanced(df, TILE_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*TILE_PARTITIONS)
        .parquet(path)
    )


def scan_partitioned_tiles(
    spark: SparkSession,
    path: str,
    years: Iterable[int] | None = None,
    quarters: Iterable[int] | None = None,
    d_types: Iterable[str] | None = None,
) -> DataFrame:
    """Read a selection of partitioned tiles; only the selected folders are listed and read."""
    df = spark.read.schema(TYPED_TILES).parquet(path)
    if d_types is not None:
        df = df.where(F.col("d_type").isin(list(d_types)))
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    if quarters is not None:
        df = df.where(F.col("quarter").isin([int(q) for q in quarters]))
    return df


def write_summary_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The summary as one CSV file with a header, ``country`` first; a null is an empty field.

    By default an existing ``path`` is an error; a job that maintains its own
    summary file passes ``mode="overwrite"`` to rewrite it.

    The summary has one row per country, year and type, so a single output
    file is small whatever the size of the tiles behind it. ``repartition(1)``
    rather than ``coalesce(1)`` keeps the upstream aggregate parallel and
    moves only the finished rows to the single writing task.
    """
    (
        df.select([f.name for f in SUMMARY.fields])
        .repartition(1)
        .write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Read-side marker of a quoted empty field (""), so that an empty string and a
# missing value (an unquoted empty field) stay apart. A private-use character
# that never occurs in names.
_EMPTY_TEXT = "\ue000"


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a summary CSV under the declared schema.

    An unquoted empty field is null; a quoted empty field is the empty string.
    """
    df = (
        spark.read.schema(SUMMARY)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_TEXT)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    text = [f.name for f in SUMMARY.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(c)) for c in text})
