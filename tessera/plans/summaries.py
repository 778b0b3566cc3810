"""Summary jobs: speeds per country, region, quarter and the whole world, and spatial checks.

The country summary is the headline output: per country, year and network
type, the test-weighted and the population-weighted mean download speed and
the number of tests behind them. Tiles are placed at their north-west corner
(or, for the centre-anchor variant, at their centre) and assigned to every
boundary feature that strictly contains that point; features sharing a name
pool their tiles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.numbers import round_half_even, safe_divide
from tessera.functions.quadkey import quadkey_point, tile_area_km2
from tessera.operators.binning import equal_width_histogram
from tessera.operators.joins import broadcast_if_small
from tessera.operators.quantiles import weighted_quantile
from tessera.operators.spatial import (
    assign_points,
    assign_points_left,
    containing_feature_counts,
    locate_tile_rows,
    with_tile_point,
)
from tessera.operators.weighting import (
    finish_weighted_speeds,
    locate_tiles,
    upload_latency,
    weighted_speed_columns,
    weighted_speeds,
)
from tessera.plans import tiles as tile_jobs
from tessera.session import materialize, run_folder
from tessera.sources import deliveries, files, tables

SUMMARY_COLUMNS = ["country", "avg_d_mbps", "avg_d_mbps_w", "k_tests", "year", "d_type"]


def country_summary_frame(annual: DataFrame, boundaries: DataFrame, anchor: str = "nw") -> DataFrame:
    """The country summary of annual tiles, as a plan."""
    located = locate_tiles(annual, boundaries, anchor)
    return weighted_speeds(located, ["country", "year", "d_type"]).select(*SUMMARY_COLUMNS)


def build_country_summary(
    spark: SparkSession,
    tables_dir: str,
    anchor: str = "nw",
    years: Iterable[int] = deliveries.DEFAULT_YEARS,
    d_types: Iterable[str] = deliveries.DEFAULT_TYPES,
) -> DataFrame:
    """The summary of the chosen years and network types.

    Annual tiles are built and written, the summary is computed from them and
    written as one CSV file with a header; the CSV is read back and returned.
    """
    folder = run_folder(spark, "country_summary")
    annual = tile_jobs.build_annual_tiles(spark, tables_dir, f"{folder}/annual_tiles", years, d_types)
    summary = country_summary_frame(annual, tables.boundaries(spark, tables_dir), anchor)
    files.write_summary_csv(summary, f"{folder}/summary_csv")
    return files.read_summary_csv(spark, f"{folder}/summary_csv")


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, year and network type: test- and population-weighted download speed
    and thousands of tests, from raw tiles, population and boundaries."""
    return build_country_summary(spark, tables_dir, "nw")


def country_summary_center_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country summary with each tile placed at its centre instead of its north-west
    corner, so fewer coastal and border tiles are lost."""
    annual = tile_jobs.annual_tiles_table(spark, tables_dir, deliveries.DEFAULT_YEARS)
    return country_summary_frame(annual, tables.boundaries(spark, tables_dir), "center")


def update_country_summary(
    spark: SparkSession,
    tables_dir: str,
    out_path: str,
    years: Iterable[int],
    d_types: Iterable[str],
) -> DataFrame:
    """The published summary with the chosen years and network types computed anew from raw tiles.

    Published rows of other periods stay exactly as they are. Only the
    deliveries of the chosen periods are read. The updated summary is written
    to ``out_path`` as one CSV file with a header and read back, with
    ``recomputed`` telling the two kinds of rows apart.
    """
    years, d_types = [int(y) for y in years], list(d_types)
    if unknown := set(d_types) - set(deliveries.DEFAULT_TYPES):
        raise ValueError(f"unknown network type: {', '.join(sorted(unknown))}")
    chosen = F.col("year").isin(years) & F.col("d_type").isin(d_types)
    annual = tile_jobs.annual_tiles_table(spark, tables_dir, years, d_types)
    built = country_summary_frame(annual, tables.boundaries(spark, tables_dir))
    # A row without a year or type is of no chosen period.
    kept = tables.speed_summary(spark, tables_dir).where(~F.coalesce(chosen, F.lit(False)))
    files.write_summary_csv(kept.select(*SUMMARY_COLUMNS).unionByName(built), out_path)
    return files.read_summary_csv(spark, out_path).withColumn("recomputed", F.coalesce(chosen, F.lit(False)))


def country_summary_year_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published country summary with mobile internet in 2023 and 2024 recomputed from raw tiles."""
    path = f"{run_folder(spark, 'country_summary_year_update')}/summary_csv"
    return update_country_summary(spark, tables_dir, path, (2023, 2024), ("mobile",))


def country_upload_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, year and type: test-weighted upload speed and latency, summed devices."""
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    located = locate_tiles(annual, tables.boundaries(spark, tables_dir))
    return upload_latency(located, ["country", "year", "d_type"]).select(
        "country", "year", "d_type", "avg_u_mbps", "avg_lat_ms", "devices"
    )


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both weighted speeds per region, year and type, pooling all the region's features."""
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    located = locate_tiles(annual, tables.boundaries(spark, tables_dir))
    return weighted_speeds(located, ["region", "year", "d_type"]).select(
        "region", "year", "d_type", "avg_d_mbps", "avg_d_mbps_w", "k_tests"
    )


def world_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both weighted speeds over every annual tile, per year and type, with no boundary join."""
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    agg = annual.groupBy("year", "d_type").agg(*weighted_speed_columns(), F.count(F.lit(1)).alias("tiles"))
    return finish_weighted_speeds(agg).select(
        "year", "d_type", "avg_d_mbps", "avg_d_mbps_w", "k_tests", F.col("tiles").cast("bigint")
    )


def quarterly_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country summary at quarterly grain: both speeds and tests per country, quarter and type."""
    quarterly = tile_jobs.quarterly_rollup(spark, tables_dir)
    with_pop = quarterly.join(tables.pop_tiles(spark, tables_dir), "quadkey", "left")
    located = locate_tiles(with_pop, tables.boundaries(spark, tables_dir))
    return weighted_speeds(located, ["country", "year", "quarter", "d_type"]).select(
        "country", "year", "quarter", "d_type", "avg_d_mbps", "avg_d_mbps_w", "k_tests"
    )


def _tested_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    tested = tile_jobs.tested_tiles(spark, tables_dir)
    lon, lat = quadkey_point("quadkey", "nw")
    return tested.select("quadkey", lon.alias("lon"), lat.alias("lat"))


def tile_feature_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tested zoom-13 tile with each feature containing its north-west corner;
    tiles in no feature keep one row with null feature and country."""
    bounds = tables.boundaries(spark, tables_dir)
    out = assign_points_left(_tested_points(spark, tables_dir), bounds, ["quadkey"], carry=("name_en",))
    return out.select("quadkey", "feature_id", F.col("name_en").alias("country"))


def overlapping_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tested tiles whose corner lies in two or more features, so they count in several countries."""
    bounds = tables.boundaries(spark, tables_dir)
    pairs = assign_points(_tested_points(spark, tables_dir), bounds, carry=("name_en",))
    grouped = pairs.groupBy("quadkey").agg(
        F.count(F.lit(1)).cast("int").alias("features"),
        F.array_sort(F.collect_list("feature_id")).alias("feature_ids"),
        F.array_sort(F.collect_set("name_en")).alias("names"),
    )
    return grouped.where(F.col("features") >= 2)


def unassigned_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and type: annual tiles and tests lost because their corner lies in no feature."""
    annual = with_tile_point(tile_jobs.annual_tiles_table(spark, tables_dir))
    keys = ["quadkey", "year", "d_type", "tests"]
    per_tile = containing_feature_counts(
        annual, tables.boundaries(spark, tables_dir), keys, lon="_tile_lon", lat="_tile_lat"
    )
    lost = F.col("features") == 0
    agg = per_tile.groupBy("year", "d_type").agg(
        F.count(F.when(lost, 1)).alias("tiles"),
        F.coalesce(F.sum(F.when(lost, F.col("tests"))), F.lit(0)).alias("tests"),
        F.sum("tests").alias("_all"),
    )
    return agg.select(
        "year",
        "d_type",
        F.col("tiles").cast("bigint"),
        F.col("tests").cast("bigint"),
        safe_divide(F.col("tests").cast("double"), F.col("_all").cast("double")).alias("share_tests"),
    )


def top_tiles_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-tested zoom-13 tiles of each country, year and type.

    A tile in two features of the same name counts once. ``row_number() <= 10``
    gets a partial group limit before the shuffle, so even a country holding
    most tiles sends at most ten rows per task.
    """
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    located = locate_tiles(annual, tables.boundaries(spark, tables_dir)).select(
        "country", "year", "d_type", "quadkey", "tests", "avg_d_kbps", "pop_2020"
    ).dropDuplicates(["country", "year", "d_type", "quadkey"])
    w = Window.partitionBy("country", "year", "d_type").orderBy(F.desc("tests"), F.asc("quadkey"))
    ranked = located.withColumn("position", F.row_number().over(w)).where(F.col("position") <= 10)
    return ranked.select(
        "country", "year", "d_type", F.col("position").cast("int"), "quadkey", "tests", "avg_d_kbps", "pop_2020"
    )


def country_tile_speed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, year and type: twenty equal-width bins of tile download speed,
    with tile counts and tests, empty bins included."""
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    located = locate_tiles(annual, tables.boundaries(spark, tables_dir))
    hist = equal_width_histogram(
        located, ["country", "year", "d_type"], "avg_d_kbps", bins=20, extra_sums={"tests": "tests"}
    )
    return hist.select(
        "country",
        "year",
        "d_type",
        "bin",
        "bin_lo",
        "bin_hi",
        F.col("count").alias("tiles"),
        F.col("tests").cast("bigint").alias("tests"),
    )


def tile_speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of tile download speed per country,
    year and type. ``percentile_approx`` is a mergeable sketch, so a country with
    most of the tiles is summarised map-side rather than in one task."""
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    located = locate_tiles(annual, tables.boundaries(spark, tables_dir)).where(F.col("avg_d_kbps").isNotNull())
    agg = located.groupBy("country", "year", "d_type").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.percentile_approx("avg_d_kbps", [0.1, 0.5, 0.9], 10000).alias("_q"),
    )
    return agg.select(
        "country",
        "year",
        "d_type",
        F.col("tiles").cast("bigint"),
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def country_population_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, year and type: the share of the population living in tiles with tests.

    pop_total is the population of every population tile in the country;
    pop_tested counts the tiles that have tests in that year and type. The
    located population tiles feed both sums, so they are checkpointed once.
    """
    bounds = tables.boundaries(spark, tables_dir)
    pop = tables.pop_tiles(spark, tables_dir).where(F.col("pop_2020").isNotNull())
    pop_located = materialize(
        locate_tile_rows(pop, bounds, carry=("name_en",)).select(
            "quadkey", "feature_id", F.col("name_en").alias("country"), F.col("pop_2020").alias("_pop")
        )
    )
    totals = pop_located.groupBy("country").agg(F.sum("_pop").alias("pop_total"))
    annual = tile_jobs.annual_tiles_table(spark, tables_dir).select("quadkey", "year", "d_type", "tests")
    located = locate_tiles(annual, bounds)
    joined = located.join(pop_located.drop("country"), ["quadkey", "feature_id"], "left")
    tested = joined.groupBy("country", "year", "d_type").agg(
        F.sum(F.when(F.col("tests") > 0, F.col("_pop"))).alias("pop_tested")
    )
    out = tested.join(broadcast_if_small(totals), "country", "left")
    return out.select(
        "country",
        "year",
        "d_type",
        F.coalesce("pop_tested", F.lit(0.0)).alias("pop_tested"),
        F.coalesce("pop_total", F.lit(0.0)).alias("pop_total"),
        safe_divide(F.coalesce("pop_tested", F.lit(0.0)), F.coalesce("pop_total", F.lit(0.0))).alias("share"),
    )


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary recomputed from tiles against the published summary, row by row."""
    annual = tile_jobs.annual_tiles_table(spark, tables_dir, deliveries.DEFAULT_YEARS)
    built = country_summary_frame(annual, tables.boundaries(spark, tables_dir)).select(
        "country",
        "year",
        "d_type",
        F.lit(True).alias("in_built"),
        F.col("avg_d_mbps").alias("built_mbps"),
        F.col("avg_d_mbps_w").alias("built_mbps_w"),
        F.col("k_tests").alias("built_k_tests"),
    )
    published = tables.speed_summary(spark, tables_dir).select(
        "country",
        "year",
        "d_type",
        F.lit(True).alias("in_published"),
        F.col("avg_d_mbps").alias("published_mbps"),
        F.col("avg_d_mbps_w").alias("published_mbps_w"),
        F.col("k_tests").alias("published_k_tests"),
    )
    joined = built.join(published, ["country", "year", "d_type"], "full")
    return joined.select(
        "country",
        "year",
        "d_type",
        F.coalesce("in_built", F.lit(False)).alias("in_built"),
        F.coalesce("in_published", F.lit(False)).alias("in_published"),
        "built_mbps",
        "published_mbps",
        "built_mbps_w",
        "published_mbps_w",
        "built_k_tests",
        "published_k_tests",
        (F.col("built_mbps") - F.col("published_mbps")).alias("diff_mbps"),
    )


# Broadband benchmark tiers, in kbps: 25 Mbps and 100 Mbps download.
SPEED_TIERS_KBPS = (25_000, 100_000)


def speed_tier_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, year and type: the share of tests and of the population of tested
    tiles living in zoom-13 tiles whose mean download speed reaches 25 and 100 Mbps.

    Population is that of the annual tiles (null as 0), as in the population-
    weighted mean; a zero total gives a null share.
    """
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    located = locate_tiles(annual, tables.boundaries(spark, tables_dir))
    t = F.coalesce(F.col("tests"), F.lit(0))
    p = F.coalesce(F.col("pop_2020"), F.lit(0.0))
    sums = [F.sum(t).alias("_t"), F.sum(p).alias("_p")]
    for tier in SPEED_TIERS_KBPS:
        fast = F.coalesce(F.col("avg_d_kbps") >= F.lit(float(tier)), F.lit(False))
        sums += [
            F.sum(F.when(fast, t).otherwise(0)).alias(f"_t{tier}"),
            F.sum(F.when(fast, p).otherwise(0.0)).alias(f"_p{tier}"),
        ]
    agg = located.groupBy("country", "year", "d_type").agg(*sums)
    shares = []
    for tier in SPEED_TIERS_KBPS:
        mbps = tier // 1000
        shares += [
            safe_divide(F.col(f"_t{tier}").cast("double"), F.col("_t").cast("double")).alias(f"share_tests_{mbps}"),
            safe_divide(F.col(f"_p{tier}"), F.col("_p")).alias(f"share_pop_{mbps}"),
        ]
    return agg.select("country", "year", "d_type", *shares)


def country_summary_by_zoom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country summary built from tiles of zoom 9 to 13, to show how the tile size moves
    the weighted speeds.

    Each level comes from the zoom pyramid (raw rows rolled up once, coarser
    levels from those partial sums, population rolled up to the same zoom); a
    tile is placed at the north-west corner of its own zoom's tile.
    """
    pyramid = tile_jobs.zoom_pyramid_job(spark, tables_dir)
    located = locate_tiles(pyramid, tables.boundaries(spark, tables_dir))
    return weighted_speeds(located, ["zoom", "country", "year", "d_type"]).select(
        "zoom", "country", "year", "d_type", "avg_d_mbps", "avg_d_mbps_w", "k_tests"
    )


def devices_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, year and type: summed devices of its tiles and devices per 1,000 people,
    with the population estimate of the country's first feature."""
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    bounds = tables.boundaries(spark, tables_dir)
    devices = upload_latency(locate_tiles(annual, bounds), ["country", "year", "d_type"]).select(
        "country", "year", "d_type", "devices"
    )
    firsts = bounds.groupBy(F.col("name_en").alias("country")).agg(F.min_by("pop_est", "feature_id").alias("pop_est"))
    out = devices.join(broadcast_if_small(firsts), "country", "left")
    per_1000 = safe_divide(F.lit(1000.0) * F.col("devices"), F.col("pop_est").cast("double"))
    return out.select("country", "year", "d_type", "devices", "pop_est", round_half_even(per_1000).alias("devices_per_1000"))


def population_weighted_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, year and type: the tile download speed below which half of the people
    in tested tiles live (tiles weighted by population), and that population.

    Computed exactly with range-partitioned running sums, so a country holding
    most tiles is split across tasks instead of sorted in one.
    """
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    located = locate_tiles(annual, tables.boundaries(spark, tables_dir))
    med = weighted_quantile(located, ["country", "year", "d_type"], "avg_d_kbps", "pop_2020", 0.5, "_kbps")
    return med.select(
        "country",
        "year",
        "d_type",
        F.col("total_weight").alias("pop_total"),
        round_half_even(F.col("_kbps") / F.lit(1000.0)).alias("median_d_mbps"),
    )


# Population density, in people per square kilometre, from which a tile counts
# as urban (the usual threshold of an urban cluster).
URBAN_DENSITY = 300.0


def urban_rural_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, year and type: both weighted speeds and tests of urban and of rural tiles.

    A zoom-13 tile is urban when its 2020 population per square kilometre
    (tile area on the sphere) reaches 300; tiles without population are rural.
    """
    annual = tile_jobs.annual_tiles_table(spark, tables_dir)
    density = F.coalesce(F.col("pop_2020"), F.lit(0.0)) / tile_area_km2("quadkey")
    classed = annual.withColumn(
        "settlement", F.when(density >= F.lit(URBAN_DENSITY), F.lit("urban")).otherwise(F.lit("rural"))
    )
    located = locate_tiles(classed, tables.boundaries(spark, tables_dir))
    keys = ["country", "year", "d_type", "settlement"]
    agg = located.groupBy(*keys).agg(*weighted_speed_columns(), F.count(F.lit(1)).alias("tiles"))
    return finish_weighted_speeds(agg).select(
        *keys, F.col("tiles").cast("bigint"), "avg_d_mbps", "avg_d_mbps_w", "k_tests"
    )
