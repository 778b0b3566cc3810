"""Readers of the input tables, each with a declared schema.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Declaring the schema up front avoids a schema-inference pass over the files and
makes a changed upstream type fail loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

SPEED_TILES = T.StructType(
    [
        T.StructField("quadkey", T.StringType()),
        T.StructField("tile", T.StringType()),
        T.StructField("avg_d_kbps", T.StringType()),
        T.StructField("avg_u_kbps", T.StringType()),
        T.StructField("avg_lat_ms", T.StringType()),
        T.StructField("avg_lat_down_ms", T.LongType()),
        T.StructField("avg_lat_up_ms", T.LongType()),
        T.StructField("tests", T.LongType()),
        T.StructField("devices", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

POP_TILES = T.StructType([T.StructField("quadkey", T.StringType()), T.StructField("pop_2020", T.DoubleType())])

POP_PIXELS = T.StructType(
    [
        T.StructField("pixel_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("pop", T.DoubleType()),
    ]
)

BOUNDARIES = T.StructType(
    [
        T.StructField("feature_id", T.IntegerType()),
        T.StructField("name_en", T.StringType()),
        T.StructField("region_wb", T.StringType()),
        T.StructField("pop_est", T.LongType()),
        T.StructField("gdp_md_est", T.DoubleType()),
        T.StructField("iso_n3", T.StringType()),
        T.StructField("wb_a3", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

SPEED_SUMMARY = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("avg_d_mbps", T.DoubleType()),
        T.StructField("avg_d_mbps_w", T.DoubleType()),
        T.StructField("k_tests", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("d_type", T.StringType()),
    ]
)

SCHEMAS = {
    "speed_tiles": SPEED_TILES,
    "pop_tiles": POP_TILES,
    "pop_pixels": POP_PIXELS,
    "boundaries": BOUNDARIES,
    "speed_summary": SPEED_SUMMARY,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def speed_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speed_tiles")


def pop_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pop_tiles")


def pop_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pop_pixels")


def boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "boundaries")


def speed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speed_summary")
