"""Test-weighted and population-weighted mean speeds over located tiles.

The test-weighted mean weighs each tile by its number of tests; the
population-weighted mean weighs it by the people living in it, so it answers
"what speed does a typical resident get" rather than "what speed does a typical
test see". Tiles without a population row weigh 0, and the population
denominator covers only tiles that have tests (never the country's population
estimate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import round_half_even, safe_divide
from tessera.operators.spatial import DEFAULT_BAND_HEIGHT, locate_tile_rows


def locate_tiles(
    tiles: DataFrame,
    boundaries: DataFrame,
    anchor: str = "nw",
    band_height: float = DEFAULT_BAND_HEIGHT,
) -> DataFrame:
    """Tile rows with ``feature_id``, ``country`` and ``region`` of every containing feature.

    Every row is located in the same pass that reads it (a broadcast join
    to the band table), so the tile plan is not evaluated twice. A tile in two
    features appears twice; a tile in none drops out.
    """
    located = locate_tile_rows(tiles, boundaries, anchor, band_height, carry=("name_en", "region_wb"))
    return located.withColumnsRenamed({"name_en": "country", "region_wb": "region"})


def weighted_speed_columns(speed: str = "avg_d_kbps") -> list:
    """Partial sums of the two weighted means and the test volume."""
    t = F.coalesce(F.col("tests"), F.lit(0))
    p = F.coalesce(F.col("pop_2020"), F.lit(0.0))
    v = F.col(speed)
    return [
        F.sum(F.when(v.isNotNull(), v * t)).alias("_sum_vt"),
        F.sum(t).alias("_sum_t"),
        F.sum(F.when(v.isNotNull(), v * p)).alias("_sum_vp"),
        F.sum(p).alias("_sum_p"),
    ]


def finish_weighted_speeds(df: DataFrame) -> DataFrame:
    """avg_d_mbps, avg_d_mbps_w and k_tests, rounded to one decimal half to even."""
    mbps = safe_divide(F.coalesce("_sum_vt", F.lit(0.0)), F.col("_sum_t").cast("double")) / F.lit(1000.0)
    mbps_w = safe_divide(F.coalesce("_sum_vp", F.lit(0.0)), F.col("_sum_p")) / F.lit(1000.0)
    return df.withColumns(
        {
            "avg_d_mbps": round_half_even(mbps),
            "avg_d_mbps_w": round_half_even(mbps_w),
            "k_tests": round_half_even(F.col("_sum_t") / F.lit(1000.0)),
        }
    ).drop("_sum_vt", "_sum_t", "_sum_vp", "_sum_p")


def weighted_speeds(df: DataFrame, keys: Sequence[str], speed: str = "avg_d_kbps") -> DataFrame:
    """Per ``keys``: avg_d_mbps, avg_d_mbps_w and k_tests of the rows of ``df``.

    ``df`` needs ``speed`` (kbps), ``tests`` and ``pop_2020``. Rows with a
    null key are dropped.
    """
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return finish_weighted_speeds(rows.groupBy(*keys).agg(*weighted_speed_columns(speed)))


def upload_latency(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: test-weighted upload (Mbps) and latency (ms), and summed devices."""
    t = F.coalesce(F.col("tests"), F.lit(0))
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("avg_u_kbps").isNotNull(), F.col("avg_u_kbps") * t)).alias("_su"),
        F.sum(F.when(F.col("avg_lat_ms").isNotNull(), F.col("avg_lat_ms") * t)).alias("_sl"),
        F.sum(t).alias("_st"),
        F.sum(F.coalesce("devices", F.lit(0))).alias("devices"),
    )
    st = F.col("_st").cast("double")
    return agg.select(
        *keys,
        round_half_even(safe_divide(F.coalesce("_su", F.lit(0.0)), st) / F.lit(1000.0)).alias("avg_u_mbps"),
        round_half_even(safe_divide(F.coalesce("_sl", F.lit(0.0)), st)).alias("avg_lat_ms"),
        F.col("devices").cast("bigint").alias("devices"),
    )
