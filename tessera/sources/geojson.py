"""GeoJSON features with any properties, written and read one feature a line.

The file is one valid FeatureCollection, which any mapping tool reads whole. Since
every feature has its own line, it is never held in memory as one text, and Spark
reads a large file back in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import GEOMETRY

#: Properties of a map of published speeds, besides the feature's number.
SPEED_PROPERTIES = {
    "country": "string",
    "year": "int",
    "d_type": "string",
    "avg_d_mbps": "double",
    "avg_d_mbps_w": "double",
    "k_tests": "double",
}
HEAD, TAIL = '{"type":"FeatureCollection","features":[', "]}"


def feature_text(properties: Sequence[str], geometry: str = "geometry") -> Column:
    """A row as a GeoJSON Feature: a Polygon if its geometry has one polygon, else a MultiPolygon; nulls are kept."""
    single = F.size(geometry) == 1
    kind = F.when(single, "Polygon").otherwise("MultiPolygon")
    shape = F.when(single, F.to_json(F.col(geometry)[0])).otherwise(F.to_json(geometry))
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(F.struct(*properties), {"ignoreNullFields": "false"}),
        F.lit(',"geometry":'),
        F.coalesce(F.concat(F.lit('{"type":"'), kind, F.lit('","coordinates":'), shape, F.lit("}")), F.lit("null")),
        F.lit("}"),
    )


def write_features(df: DataFrame, path: str, properties: Sequence[str], order: Sequence[str]) -> None:
    """Write ``df`` as a single GeoJSON file in the folder ``path``, its features in the given order.

    The texts are made in parallel. One file has one writer, which passes the
    sorted lines on one at a time.
    """
    features = df.select(F.lit(1).alias("_part"), F.struct(*order).alias("_order"), feature_text(properties).alias("value"))
    position = F.row_number().over(Window.partitionBy("_part").orderBy("_order"))
    lines = features.withColumn("_row", position).select("_part", "_row", F.concat(F.when(F.col("_row") > 1, ",").otherwise(""), "value").alias("value"))
    frame = df.sparkSession.createDataFrame([(0, 0, HEAD), (2, 0, TAIL)], "_part int, _row int, value string")
    lines.unionByName(frame).repartition(1).sortWithinPartitions("_part", "_row").select("value").write.text(path)


def read_features(spark: SparkSession, path: str, properties: str) -> DataFrame:
    """The features of a file that :func:`write_features` wrote: its properties (a schema), geometry_type and geometry."""
    lines = spark.read.text(path).where(~F.col("value").isin(HEAD, TAIL))
    schema = f"properties struct<{', '.join(':'.join(p.split()) for p in properties.split(','))}>, geometry struct<type:string, coordinates:string>"
    feature = F.from_json(F.ltrim("value", F.lit(",")), schema, {"mode": "FAILFAST"})
    found = lines.select(feature.alias("f")).select("f.properties.*", F.col("f.geometry.type").alias("geometry_type"), "f.geometry.coordinates")
    one = F.array(F.from_json("coordinates", "array<array<array<double>>>"))
    many = F.from_json("coordinates", "array<array<array<array<double>>>>")
    return found.withColumn("geometry", F.when(F.col("geometry_type") == "Polygon", one).otherwise(many).cast(GEOMETRY)).drop("coordinates")
