"""Test-weighted rollups of speed tiles across zoom levels and periods.

A tile's three means (download, upload, latency) are combined as
``sum(mean * tests) / sum(tests)``. A row with a missing mean drops out of that
numerator but keeps its tests in the denominator, so a group whose mean is
always missing but which has tests gets 0, and a group with no tests gets null.
Tests and devices are plain sums (devices is therefore not a distinct count).

All sums are algebraic, so Spark combines them map-side before the shuffle:
one heavily repeated tile (a capital's catch-all tile) costs one partial row
per task, not a hot reducer. Rolling quarters up first and then years is the
same as one ``groupBy`` over the year, so the annual rollup is a single fused
aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import safe_divide
from tessera.functions.quadkey import POPULATION_ZOOM, parent_tile

MEASURES = ("avg_d_kbps", "avg_u_kbps", "avg_lat_ms")


def weighted_sum_columns(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Partial sums behind the weighted means: ``sum_<m>`` = sum(m * tests), tests, devices."""
    t = F.coalesce(F.col("tests"), F.lit(0))
    sums = [F.sum(F.when(F.col(m).isNotNull(), F.col(m) * t)).alias(f"sum_{m}") for m in measures]
    return sums + [
        F.sum(t).alias("tests"),
        F.sum(F.coalesce(F.col("devices"), F.lit(0))).alias("devices"),
    ]


def merge_sum_columns(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Combine partial sums produced by :func:`weighted_sum_columns`."""
    return [F.sum(f"sum_{m}").alias(f"sum_{m}") for m in measures] + [
        F.sum("tests").alias("tests"),
        F.sum("devices").alias("devices"),
    ]


def finish_means(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Turn partial sums into means: null for no tests, 0 for tests without any value."""
    means = {
        m: safe_divide(F.coalesce(F.col(f"sum_{m}"), F.lit(0.0)), F.col("tests")).cast("double") for m in measures
    }
    return df.withColumns(means).drop(*[f"sum_{m}" for m in measures]).withColumns(
        {"tests": F.coalesce("tests", F.lit(0)).cast("bigint"), "devices": F.coalesce("devices", F.lit(0)).cast("bigint")}
    )


def rollup_tiles(typed: DataFrame, keys: Sequence[str], zoom: int = POPULATION_ZOOM) -> DataFrame:
    """Roll typed tiles up to ``zoom`` per ``keys`` (for example year, quarter, d_type).

    Rows without a quadkey are dropped. The output has one row per
    (quadkey, *keys) that has any row, with the three weighted means, tests
    and devices.
    """
    rows = typed.where(F.col("quadkey").isNotNull()).withColumn("quadkey", parent_tile("quadkey", zoom))
    agg = rows.groupBy("quadkey", *keys).agg(*weighted_sum_columns())
    return finish_means(agg).select("quadkey", *keys, *MEASURES, "tests", "devices")


def rollup_quarter(typed: DataFrame, zoom: int = POPULATION_ZOOM) -> DataFrame:
    """Quarterly rollup: one row per (quadkey, year, quarter, d_type)."""
    return rollup_tiles(typed, ["year", "quarter", "d_type"], zoom)


def rollup_year(typed: DataFrame, zoom: int = POPULATION_ZOOM) -> DataFrame:
    """Annual rollup, quarters and years fused: one row per (quadkey, year, d_type)."""
    return rollup_tiles(typed, ["year", "d_type"], zoom)


def rollup_population(pop: DataFrame, zoom: int) -> DataFrame:
    """Sum zoom-13 population tiles into ``zoom`` tiles.

    ``pop_2020`` is the sum of the non-null values (null when all are null);
    ``tiles`` counts the rows, null values included.
    """
    return pop.groupBy(parent_tile("quadkey", zoom).alias("quadkey")).agg(
        F.sum("pop_2020").alias("pop_2020"), F.count(F.lit(1)).alias("tiles")
    )


def attach_population(tiles: DataFrame, pop: DataFrame, zoom: int = POPULATION_ZOOM) -> DataFrame:
    """Left-join population on the quadkey; tiles without a population row get null.

    For a zoom coarser than the population grid, population is first rolled
    up to that zoom; a finer zoom is rejected, because it would match nothing.
    """
    if zoom > POPULATION_ZOOM:
        raise ValueError(f"zoom {zoom} is finer than the population grid (zoom {POPULATION_ZOOM})")
    if zoom < POPULATION_ZOOM:
        pop = rollup_population(pop, zoom)
    return tiles.join(pop.select("quadkey", "pop_2020"), "quadkey", "left")


def annual_tiles_frame(typed: DataFrame, pop: DataFrame, zoom: int = POPULATION_ZOOM) -> DataFrame:
    """Annual tiles at ``zoom`` with population: the schema of the annual tiles output."""
    if zoom > POPULATION_ZOOM:
        raise ValueError(f"zoom {zoom} is finer than the population grid (zoom {POPULATION_ZOOM})")
    annual = rollup_year(typed, zoom)
    return attach_population(annual, pop, zoom).select(
        "quadkey", *MEASURES, "tests", "devices", "pop_2020", "year", "d_type", F.lit(zoom).alias("zoom")
    )


def speed_pyramid(typed: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Annual tiles at several zoom levels, without population.

    The rows are rolled up once to the finest requested zoom; coarser levels
    are derived from those partial sums (sums of sums), so the raw rows are
    shuffled once.
    """
    rows = typed.where(F.col("quadkey").isNotNull()).withColumn("quadkey", parent_tile("quadkey", max(zooms)))
    base = rows.groupBy("quadkey", "year", "d_type").agg(*weighted_sum_columns())
    spread = base.select("*", _levels(zooms)).withColumn("quadkey", F.expr("substring(quadkey, 1, zoom)"))
    return finish_means(spread.groupBy("zoom", "quadkey", "year", "d_type").agg(*merge_sum_columns()))


def _levels(zooms: Sequence[int]) -> Column:
    return F.explode(F.array(*[F.lit(z) for z in zooms])).alias("zoom")


def zoom_pyramid(typed: DataFrame, pop: DataFrame, zooms: Sequence[int] = (9, 10, 11, 12, 13)) -> DataFrame:
    """Annual tiles at several zoom levels in one pass, each with population rolled up to the same zoom."""
    zooms = sorted(set(zooms))
    finest = zooms[-1]
    if finest > POPULATION_ZOOM:
        raise ValueError(f"zoom {finest} is finer than the population grid (zoom {POPULATION_ZOOM})")
    merged, levels = speed_pyramid(typed, zooms), _levels(zooms)
    pop_levels = (
        pop.where(F.col("pop_2020").isNotNull())
        .groupBy(parent_tile("quadkey", finest).alias("quadkey"))
        .agg(F.sum("pop_2020").alias("pop_2020"))
        .select("*", levels)
        .withColumn("quadkey", F.expr("substring(quadkey, 1, zoom)"))
        .groupBy("zoom", "quadkey")
        .agg(F.sum("pop_2020").alias("pop_2020"))
    )
    return merged.join(pop_levels, ["zoom", "quadkey"], "left").select(
        F.col("zoom").cast("int").alias("zoom"),
        "quadkey",
        "year",
        "d_type",
        *MEASURES,
        "tests",
        "devices",
        "pop_2020",
    )
