"""Jobs about the service that people get where they live: slow areas, and speeds over all residents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import safe_divide
from tessera.functions.quadkey import MAX_LATITUDE, POPULATION_ZOOM, lonlat_to_quadkey
from tessera.operators.areas import connected_tiles
from tessera.operators.rollup import speed_pyramid
from tessera.operators.spatial import assign_points, assign_tiles
from tessera.plans import tiles as tile_jobs
from tessera.session import materialize
from tessera.sources import deliveries, tables

#: Mean download speed, in kbps, below which a tile counts as slow.
SLOW_BELOW = 25_000
#: Zoom levels searched for a speed: a resident's own tile first, then larger ones.
LOOKUP_ZOOMS = range(9, POPULATION_ZOOM + 1)


def slow_areas(annual: DataFrame, boundaries: DataFrame, slow_below: float = SLOW_BELOW) -> DataFrame:
    """Connected areas of inhabited, tested tiles slower than ``slow_below`` kbps, per year and network type."""
    period = ["year", "d_type"]
    slow = materialize(
        annual.where((F.col("tests") > 0) & (F.col("pop_2020") > 0) & (F.col("avg_d_kbps") < slow_below)).select(
            *period, "quadkey", "avg_d_kbps", "tests", "pop_2020"
        )
    )
    areas = materialize(connected_tiles(slow, period))
    figures = (
        slow.join(areas, [*period, "quadkey"])
        .groupBy("area", *period)
        .agg(
            F.count(F.lit(1)).alias("tiles"),
            F.sum("pop_2020").alias("population"),
            F.sum("tests").alias("tests"),
            (F.sum(F.col("avg_d_kbps") * F.col("pop_2020")) / F.sum("pop_2020") / 1000).alias("avg_d_mbps"),
        )
    )
    # Names are made distinct before they are gathered, so a list is never longer than the boundary layer.
    places = assign_tiles(slow, boundaries, carry=("name_en",)).select("quadkey", "name_en")
    names = (
        areas.join(places, "quadkey")
        .select("area", *period, "name_en")
        .distinct()
        .groupBy("area", *period)
        .agg(F.array_sort(F.collect_set("name_en")).alias("countries"))
    )
    return figures.join(names, ["area", *period], "left").select(
        F.col("area").alias("area_id"),
        *period,
        "tiles",
        "population",
        "tests",
        "avg_d_mbps",
        F.coalesce("countries", F.array().cast("array<string>")).alias("countries"),
    )


def slow_service_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas of slow internet, across borders, with the people living in each."""
    return slow_areas(tile_jobs.annual_tiles_table(spark, tables_dir), tables.boundaries(spark, tables_dir))


def people_by_tile(pixels: DataFrame, boundaries: DataFrame, zoom: int = POPULATION_ZOOM) -> DataFrame:
    """(country, quadkey, pop): the people of each country in each tile, from population pixels.

    A pixel counts in every feature that contains its centre; features sharing
    a name pool. Pixels without people, beyond the tile grid or in no feature drop out.
    """
    usable = (F.col("pop") > 0) & (F.col("pop") < float("inf")) & (F.abs("lat") <= MAX_LATITUDE)
    placed = assign_points(pixels.where(usable).select("lon", "lat", "pop"), boundaries, carry=("name_en",))
    return placed.groupBy(F.col("name_en").alias("country"), lonlat_to_quadkey("lon", "lat", zoom).alias("quadkey")).agg(F.sum("pop").alias("pop"))


def resident_speeds(people: DataFrame, pyramid: DataFrame) -> DataFrame:
    """Per country, year and network type, the mean speed over all its people, and how many have one.

    ``people`` has country, quadkey and pop; ``pyramid`` has annual tiles of
    several zooms. Everyone gets the speed of the smallest tested tile around
    them. All zooms are looked up in one join: a tile of people is listed under
    the keys of all tiles around it.
    """
    people, pyramid = materialize(people), materialize(pyramid.select("quadkey", "year", "d_type", "avg_d_kbps", "tests"))
    zooms = F.array(*[F.lit(z) for z in LOOKUP_ZOOMS])
    around = people.select("country", F.col("quadkey").alias("home"), "pop", F.explode(zooms).alias("zoom")).withColumn(
        "quadkey", F.expr("left(home, zoom)")
    )
    nearest = (
        around.join(pyramid.where("tests > 0"), "quadkey")
        .groupBy("country", "home", "year", "d_type")
        .agg(F.max(F.struct("zoom", "avg_d_kbps")).alias("best"), F.first("pop").alias("pop"))
    )
    served = nearest.groupBy("country", "year", "d_type").agg(
        F.sum(F.when(F.col("best.zoom") == max(LOOKUP_ZOOMS), F.col("pop"))).alias("tested"),
        F.sum("pop").alias("reached"),
        F.sum(F.col("pop") * F.col("best.avg_d_kbps")).alias("speed"),
    )
    periods = pyramid.select("year", "d_type").distinct()
    every = periods.select(F.array_sort(F.collect_list(F.struct("year", "d_type")))).scalar()
    totals = people.groupBy("country").agg(F.sum("pop").alias("population")).select("*", F.inline(every))

    def share(part: str) -> F.Column:
        # Sums taken in another order may differ in the last digit; a share is at most 1.
        return F.least(F.coalesce(F.col(part), F.lit(0.0)) / F.col("population"), F.lit(1.0))

    return totals.join(served, ["country", "year", "d_type"], "left").select(
        "country",
        "year",
        "d_type",
        "population",
        share("tested").alias("tested_share"),
        share("reached").alias("reached_share"),
        (safe_divide(F.col("speed"), F.col("reached")) / 1000).alias("avg_d_mbps"),
    )


def resident_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean download speed over all residents of a country; people in untested tiles get the
    speed of the nearest larger tile with tests."""
    typed = deliveries.select_periods(tile_jobs.current_tiles(spark, tables_dir))
    people = people_by_tile(tables.pop_pixels(spark, tables_dir), tables.boundaries(spark, tables_dir))
    return resident_speeds(people, speed_pyramid(typed, LOOKUP_ZOOMS))
