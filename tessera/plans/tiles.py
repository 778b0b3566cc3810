"""Tile jobs: typed deliveries, quarterly and annual rollups, population grids, pyramids.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write files
write under a fresh folder below ``spark.checkpoint.dir`` and return what they
read back, so the returned plan starts from the written files.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.numbers import percent_change
from tessera.functions.quadkey import POPULATION_ZOOM, lonlat_to_quadkey, parent_tile, quadkey_point
from tessera.operators.rollup import annual_tiles_frame, rollup_population, rollup_quarter, zoom_pyramid
from tessera.session import run_folder
from tessera.sources import deliveries, files, tables


def current_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-version raw rows with periods and numeric measures."""
    return deliveries.current_typed_tiles(tables.speed_tiles(spark, tables_dir))


def typed_quarterly_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw deliveries under a declared schema: period from the file name, numeric
    measures, superseded file versions left out, one row per counted raw row."""
    return deliveries.typed_quarterly_tiles(tables.speed_tiles(spark, tables_dir))


def quarterly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoom-16 tiles rolled up to zoom-13 tiles per quarter, means weighted by tests."""
    typed = deliveries.select_periods(current_tiles(spark, tables_dir))
    return rollup_quarter(typed).select(
        "quadkey", "year", "quarter", "d_type", "avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests", "devices"
    )


def annual_tiles_table(
    spark: SparkSession,
    tables_dir: str,
    years: Iterable[int] | None = None,
    d_types: Iterable[str] = deliveries.DEFAULT_TYPES,
    zoom: int = POPULATION_ZOOM,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Annual tiles as a plan (not written): quarters and years rolled up, population attached."""
    if zoom > POPULATION_ZOOM:
        raise ValueError(f"zoom {zoom} is finer than the population grid (zoom {POPULATION_ZOOM})")
    raw, d_types = tables.speed_tiles(spark, tables_dir), list(d_types)
    if years is not None:
        years = list(years)
        raw = deliveries.select_files(raw, years, d_types)
    typed = deliveries.select_periods(deliveries.current_typed_tiles(raw, versions), years, d_types)
    return annual_tiles_frame(typed, tables.pop_tiles(spark, tables_dir), zoom)


def build_annual_tiles(
    spark: SparkSession,
    tables_dir: str,
    out_path: str,
    years: Iterable[int] | None = None,
    d_types: Iterable[str] = deliveries.DEFAULT_TYPES,
    zoom: int = POPULATION_ZOOM,
) -> DataFrame:
    """Build annual tiles for the requested years (by default all delivered ones) and types in ``out_path``.

    Missing periods are reported; the job fails only when none of the
    requested periods has a file. Returns the written tiles, read back.
    """
    d_types = list(d_types)
    if zoom > POPULATION_ZOOM:
        raise ValueError(f"zoom {zoom} is finer than the population grid (zoom {POPULATION_ZOOM})")
    raw = tables.speed_tiles(spark, tables_dir)
    versions = deliveries.current_versions(raw)
    if years is None:
        years = [r.year for r in versions.where("year is not null").select("year").distinct().orderBy("year").collect()]
    else:
        years = list(years)
    deliveries.check_periods(spark, raw, years, d_types, versions)
    files.write_annual_tiles(annual_tiles_table(spark, tables_dir, years, d_types, zoom, versions), out_path)
    return files.scan_annual_tiles(spark, out_path, years, d_types, zoom)


def annual_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoom-13 annual tiles for all delivered years and both network types, with 2020 population,
    written as gzip Parquet partitioned by d_type, year and zoom."""
    return build_annual_tiles(spark, tables_dir, run_folder(spark, "annual_tiles"))


def tile_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five smallest quadkeys of each year and type, as a quick look at the rollup.

    ``row_number() <= 5`` is planned with a partial group limit before the
    shuffle, so each task sends at most five rows per year and type.
    """
    annual = annual_tiles_table(spark, tables_dir)
    w = Window.partitionBy("year", "d_type").orderBy("quadkey")
    return (
        annual.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= 5)
        .select(
            "year",
            "d_type",
            F.col("position").cast("int"),
            "quadkey",
            "avg_d_kbps",
            "avg_u_kbps",
            "avg_lat_ms",
            "tests",
            "devices",
            "pop_2020",
        )
    )


def zoom_pyramid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual tiles at zooms 9 to 13 (the years and types of the annual tiles), each with
    population rolled up to the same zoom."""
    typed = deliveries.select_periods(current_tiles(spark, tables_dir))
    return zoom_pyramid(typed, tables.pop_tiles(spark, tables_dir), (9, 10, 11, 12, 13))


def tested_tiles(spark: SparkSession, tables_dir: str, zoom: int = POPULATION_ZOOM) -> DataFrame:
    """Distinct zoom-13 tiles that have any delivered row (every file version)."""
    raw = tables.speed_tiles(spark, tables_dir)
    return raw.where(F.col("quadkey").isNotNull()).select(parent_tile("quadkey", zoom).alias("quadkey")).distinct()


def tile_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tested zoom-13 tile with its north-west corner and centre in degrees."""
    tiles = tested_tiles(spark, tables_dir)
    nw_lon, nw_lat = quadkey_point("quadkey", "nw")
    c_lon, c_lat = quadkey_point("quadkey", "center")
    return tiles.select(
        "quadkey",
        nw_lon.alias("nw_lon"),
        nw_lat.alias("nw_lat"),
        c_lon.alias("center_lon"),
        c_lat.alias("center_lat"),
    )


def pixel_tile_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every population pixel with the zoom-13 quadkey of the tile holding its centre."""
    px = tables.pop_pixels(spark, tables_dir)
    return px.select("pixel_id", lonlat_to_quadkey("lon", "lat", POPULATION_ZOOM).alias("quadkey"), "pop")


def population_grid_frame(pixels: DataFrame, zoom: int = POPULATION_ZOOM) -> DataFrame:
    """Population per tile from pixels: usable pop (not null, not negative) summed per quadkey."""
    usable = pixels.where(F.col("pop").isNotNull() & (F.col("pop") >= 0))
    return usable.groupBy(lonlat_to_quadkey("lon", "lat", zoom).alias("quadkey")).agg(
        F.sum("pop").alias("pop_2020")
    )


def population_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per zoom-13 tile built from 1 km pixels: the population input of the annual tiles."""
    return population_grid_frame(tables.pop_pixels(spark, tables_dir))


def population_rollup_zoom9(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoom-13 population tiles summed into zoom-9 tiles, with the number of tiles behind each."""
    return rollup_population(tables.pop_tiles(spark, tables_dir), 9).select(
        "quadkey", "pop_2020", F.col("tiles").cast("bigint")
    )


def population_source_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per zoom-13 tile from pixels against the published population tiles."""
    grid = population_grid(spark, tables_dir).select("quadkey", F.col("pop_2020").alias("from_pixels"))
    pub = tables.pop_tiles(spark, tables_dir).select("quadkey", F.col("pop_2020").alias("published"))
    joined = grid.join(pub, "quadkey", "full")
    return joined.select(
        "quadkey", "from_pixels", "published", (F.col("from_pixels") - F.col("published")).alias("diff")
    )


def tile_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zoom-13 tile and type, the change in download speed and tests on the previous year.

    A window over (quadkey, d_type) holds at most one row per year, so
    ``lag`` reads the previous row within one shuffle; a gap year is not
    bridged.
    """
    annual = annual_tiles_table(spark, tables_dir)
    w = Window.partitionBy("quadkey", "d_type").orderBy("year")
    with_prev = annual.select(
        "quadkey",
        "d_type",
        "year",
        "avg_d_kbps",
        "tests",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("avg_d_kbps").over(w).alias("prev_kbps"),
        F.lag("tests").over(w).alias("prev_tests"),
    ).where(F.col("prev_year") == F.col("year") - 1)
    return with_prev.select(
        "quadkey",
        "d_type",
        "year",
        "avg_d_kbps",
        "prev_kbps",
        percent_change("avg_d_kbps", "prev_kbps").alias("change_pct"),
        "tests",
        "prev_tests",
        (F.col("tests") - F.col("prev_tests")).alias("tests_change"),
    )


def partition_tile_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tiles written as d_type/year/quarter folders; 2023-2024 read back by partition.

    Only the selected folders are listed and read (the plan shows the
    partition filters), and the counts come from the files read back.
    """
    path = run_folder(spark, "partition_tile_files")
    typed = deliveries.select_periods(typed_quarterly_tiles(spark, tables_dir))
    files.write_partitioned_tiles(typed, path)
    back = files.scan_partitioned_tiles(spark, path, years=[2023, 2024])
    return back.groupBy("d_type", "year", "quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce("tests", F.lit(0))).cast("bigint").alias("tests"),
        F.count(F.when(F.col("avg_d_kbps").isNull(), 1)).alias("bad_download"),
    )


def available_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the 48 default quarterly files exist, with versions, current rows and latest time."""
    return deliveries.available_periods(spark, tables.speed_tiles(spark, tables_dir))


# Deliveries published before this instant form the initial build; later ones are merged.
MERGE_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)


def merge_annual_tiles(
    spark: SparkSession,
    raw: DataFrame,
    new_rows: DataFrame,
    pop: DataFrame,
    out_path: str,
    zoom: int = POPULATION_ZOOM,
) -> None:
    """Merge newly delivered rows into annual tiles at ``out_path`` in place.

    Every (year, d_type) that has a file among ``new_rows`` is rebuilt from
    all rows of ``raw`` (which include the new ones), a later version of a
    file replacing an earlier one; only those partitions are rewritten (dynamic
    partition overwrite), every other partition is left as it is. Only the
    files of these periods are read; a period left without tiles is emptied.
    """
    new_files = new_rows.select("source_file").distinct().select(*deliveries.period_columns("source_file"))
    affected = {(r.d_type, r.year) for r in new_files.where("year is not null").select("d_type", "year").distinct().collect()}
    names = [deliveries.file_name(year, quarter, d_type) for d_type, year in sorted(affected) for quarter in deliveries.QUARTERS]
    rebuilt = deliveries.select_periods(deliveries.current_typed_tiles(raw.where(F.col("source_file").isin(names))))
    files.write_annual_tiles(annual_tiles_frame(rebuilt, pop, zoom), out_path)
    filled = {(r.d_type, r.year) for r in rebuilt.where("quadkey is not null").select("d_type", "year").distinct().collect()}
    emptied = [{"d_type": d_type, "year": year, "zoom": zoom} for d_type, year in sorted(affected - filled)]
    files.empty_partitions(spark, out_path, files.ANNUAL_TILES, emptied)


def annual_tiles_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual tiles built from deliveries published before 2023-01-01 UTC, then the later
    deliveries merged in place, rewriting only the year-type partitions they touch."""
    cutoff = F.lit(MERGE_CUTOFF)
    out_path = f"{run_folder(spark, 'annual_tiles_incremental_merge')}/annual_tiles"
    raw = tables.speed_tiles(spark, tables_dir)
    pop = tables.pop_tiles(spark, tables_dir)
    before = raw.where(F.col("published_at") < cutoff)
    initial = deliveries.select_periods(deliveries.current_typed_tiles(before))
    files.write_annual_tiles(annual_tiles_frame(initial, pop), out_path)
    later = raw.where(F.col("published_at") >= cutoff)
    merge_annual_tiles(spark, raw, later, pop, out_path)
    return files.scan_annual_tiles(spark, out_path)
