"""Jobs over the published summary and the boundary layer alone.

Attribute tables, report dimensions, name checks, simple comparisons across
years and network types, geometry checks and projection, and the summary CSV
round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import network_type_code, network_type_label
from tessera.functions.numbers import percent_change, safe_divide
from tessera.operators import slices
from tessera.operators.joins import broadcast_if_small
from tessera.operators.slices import feature_scopes, first_match_per_country
from tessera.operators.spatial import geometry_stats, reproject_vertices
from tessera.plans.reports import tests_per_thousand
from tessera.session import run_folder
from tessera.sources import files, tables


def boundary_attributes_frame(boundaries: DataFrame) -> DataFrame:
    """Attribute table with normalised names and a strict integer code; no geometry.

    ``iso_n3`` is parsed as a base-10 integer ('004' is 4, '-99' is -99); a
    text that is not an integer fails the job, whatever the session's ANSI
    setting.
    """
    text = F.col("iso_n3")
    parsed = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast("int"))
    strict = F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("iso_n3 is not an integer: "), text)),
    ).otherwise(parsed)
    return boundaries.select(
        "feature_id",
        F.col("name_en").alias("country"),
        F.col("region_wb").alias("region"),
        "pop_est",
        "gdp_md_est",
        strict.cast("int").alias("iso_n3"),
        "wb_a3",
    )


def boundary_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features as an attribute table: country, region, strict integer ISO code."""
    return boundary_attributes_frame(tables.boundaries(spark, tables_dir))


def first_feature_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole feature row per name (the first in file order) and the number of features
    sharing that name."""
    b = tables.boundaries(spark, tables_dir)
    first = b.groupBy("name_en").agg(
        F.min_by(F.struct("feature_id", "region_wb", "pop_est", "iso_n3"), "feature_id").alias("_r"),
        F.count(F.lit(1)).alias("features"),
    )
    return first.select(
        "name_en", "_r.feature_id", "_r.region_wb", "_r.pop_est", "_r.iso_n3", F.col("features").cast("bigint")
    )


def region_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report scopes ('World' and every region) with their features and distinct countries."""
    fs = feature_scopes(tables.boundaries(spark, tables_dir))
    return fs.groupBy("scope").agg(
        F.count(F.lit(1)).alias("features"), F.countDistinct("country").alias("countries")
    )


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The choices a report offers: years, regions, and the countries of each scope."""
    summary, b = tables.speed_summary(spark, tables_dir), tables.boundaries(spark, tables_dir)
    years = summary.select(
        F.lit("year").alias("kind"), F.lit(None).cast("string").alias("scope"), F.col("year").cast("string").alias("value")
    ).distinct()
    regions = b.where(F.col("region_wb").isNotNull()).select(
        F.lit("region").alias("kind"), F.lit(None).cast("string").alias("scope"), F.col("region_wb").alias("value")
    ).distinct()
    countries = feature_scopes(b).where(F.col("country").isNotNull()).select(
        F.lit("country").alias("kind"), "scope", F.col("country").alias("value")
    ).distinct()
    return years.unionByName(regions).unionByName(countries)


def mask_low_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every summary row, with both speeds blanked where fewer than 1,000 tests back them."""
    return slices.mask_low_sample(tables.speed_summary(spark, tables_dir))


def latest_year_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, the eligible rows of the latest year of the whole selection (not per country)."""
    rows = slices.filter_min_sample(tables.speed_summary(spark, tables_dir))
    return slices.latest_year_rows(rows).select("country", "avg_d_mbps", "avg_d_mbps_w", "k_tests", "year", "d_type")


def country_speed_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year percent change of both published speeds per country and type.

    The previous row is the same country and type at ``year - 1``, found by a
    self-join, so a gap year is not bridged.
    """
    s = tables.speed_summary(spark, tables_dir)
    prev = s.select(
        "country",
        "d_type",
        (F.col("year") + 1).alias("year"),
        F.col("avg_d_mbps").alias("prev_mbps"),
        F.col("avg_d_mbps_w").alias("prev_mbps_w"),
    )
    j = s.join(prev, ["country", "d_type", "year"], "left")
    return j.select(
        "country",
        "year",
        "d_type",
        "avg_d_mbps",
        "prev_mbps",
        percent_change("avg_d_mbps", "prev_mbps").alias("change_pct"),
        "avg_d_mbps_w",
        "prev_mbps_w",
        percent_change("avg_d_mbps_w", "prev_mbps_w").alias("change_pct_w"),
    )


def fixed_mobile_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and year: how much faster fixed internet is than mobile, both weightings."""
    s = tables.speed_summary(spark, tables_dir)
    fixed = s.where(F.col("d_type") == "fixed").select(
        "country", "year", F.col("avg_d_mbps").alias("_f"), F.col("avg_d_mbps_w").alias("_fw")
    )
    mobile = s.where(F.col("d_type") == "mobile").select(
        "country", "year", F.col("avg_d_mbps").alias("_m"), F.col("avg_d_mbps_w").alias("_mw")
    )
    j = fixed.join(mobile, ["country", "year"], "inner")
    return j.select(
        "country",
        "year",
        (F.col("_f") - F.col("_m")).alias("gap_mbps"),
        (F.col("_fw") - F.col("_mw")).alias("gap_mbps_w"),
        safe_divide("_f", "_m").alias("ratio"),
    )


def tests_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tests per 1,000 people for every published row, with the population estimate of the
    country's first boundary feature."""
    s, b = tables.speed_summary(spark, tables_dir), tables.boundaries(spark, tables_dir)
    firsts = first_match_per_country(
        b.select(F.col("name_en").alias("country"), "feature_id", "pop_est"), ["country"]
    )
    j = s.join(broadcast_if_small(firsts), "country", "inner")
    return j.select(
        "country", "year", "d_type", "k_tests", "pop_est", tests_per_thousand("k_tests", "pop_est").alias("tests_per_1000")
    )


def network_type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each network type code of the summary with its display label, and the label mapped back."""
    codes = tables.speed_summary(spark, tables_dir).select("d_type").distinct()
    labelled = codes.withColumn("label", network_type_label("d_type"))
    return labelled.withColumn("code_back", network_type_code("label"))


def _name_key(c: F.Column) -> F.Column:
    """A name compared without case or surrounding spaces."""
    return F.lower(F.trim(c))


def summary_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names found on only one side of the summary-boundary join, with near matches
    (equal when case and surrounding spaces are ignored) from the other side."""
    s = tables.speed_summary(spark, tables_dir).select(F.col("country").alias("name")).distinct()
    b = tables.boundaries(spark, tables_dir).select(F.col("name_en").alias("name")).where(F.col("name").isNotNull()).distinct()
    one_sided = s.join(b, "name", "left_anti").withColumn("side", F.lit("summary_only")).unionByName(
        b.join(s, "name", "left_anti").withColumn("side", F.lit("boundary_only"))
    )
    # Candidates for each side are all names of the other side.
    candidates = b.withColumn("side", F.lit("summary_only")).unionByName(s.withColumn("side", F.lit("boundary_only")))
    candidates = candidates.select("side", _name_key(F.col("name")).alias("_k"), F.col("name").alias("_other"))
    near = one_sided.withColumn("_k", _name_key(F.col("name"))).join(candidates, ["side", "_k"], "left")
    return near.groupBy("name", "side").agg(F.array_sort(F.collect_set("_other")).alias("near_matches"))


def boundary_geometry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: parts, rings, vertices, extent, planar area in square degrees, closure."""
    return geometry_stats(tables.boundaries(spark, tables_dir))


def reproject_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every boundary vertex projected to Equal Earth metres, for area-true maps."""
    return reproject_vertices(tables.boundaries(spark, tables_dir))


def summary_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary written as one CSV file with a header and read back under a declared schema."""
    path = f"{run_folder(spark, 'summary_csv')}/summary_csv"
    files.write_summary_csv(tables.speed_summary(spark, tables_dir), path)
    return files.read_summary_csv(spark, path)

