"""Connected areas: chains of any length over many blocks, compared with a flood fill."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.functions.quadkey import quadkey_from_xy
from tessera.operators.areas import connected_tiles
from tessera.plans.service import slow_areas


def flood_fill(cells):
    """The least cell, in quadkey order, of every cell's area."""

    def key(cell):
        return [(cell[0] >> i & 1) + 2 * (cell[1] >> i & 1) for i in range(12, -1, -1)]

    left, area = set(cells), {}
    while left:
        found = [left.pop()]
        for x, y in found:
            near = {(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)} & left
            left -= near
            found += near
        area |= dict.fromkeys(found, min(found, key=key))
    return area


def found_areas(spark, cells):
    tiles = spark.createDataFrame([(*c, k) for k, cs in cells.items() for c in cs], "x long, y long, year int")
    areas = connected_tiles(tiles.withColumn("quadkey", quadkey_from_xy("x", "y", 13)), ["year"])
    at = tiles.distinct().withColumn("quadkey", quadkey_from_xy("x", "y", 13))
    named = areas.join(at, ["quadkey", "year"]).join(at.select("year", F.col("quadkey").alias("area"), F.col("x").alias("ax"), F.col("y").alias("ay")), ["year", "area"])
    return {(r.year, r.x, r.y): (r.ax, r.ay) for r in named.collect()}


def test_areas_equal_a_flood_fill(spark):
    rng = random.Random(5)
    # A snake through 20 blocks, scattered tiles around a block corner, and the map's two edges.
    snake = [(x, 500 + (x // 40) % 2) for x in range(40, 1300)]
    scattered = [(rng.randrange(90, 170), rng.randrange(90, 170)) for _ in range(2200)]
    cells = {2020: [*snake, *scattered, (0, 7), (8191, 7)], 2021: [c for c in snake if c[0] != 640] + [(5, 5), (5, 5)]}
    expected = {(year, *cell): first for year, cs in cells.items() for cell, first in flood_fill(cs).items()}
    assert found_areas(spark, cells) == expected


def test_slow_areas_cross_borders_and_skip_fast_or_empty_tiles(spark):
    # Tiles in a row, each 360/8192 degrees wide; the border between A and B lies between the second and the third.
    def tile(x, kbps, tests, people, d_type="fixed"):
        return x, 4000, kbps, tests, people, 2023, d_type

    rows = [
        tile(4200, 10_000.0, 5, 100.0), tile(4201, 20_000.0, 5, 300.0), tile(4202, 5_000.0, 1, 100.0), tile(4203, 25_000.0, 9, 100.0),
        tile(4204, 1_000.0, 9, 50.0), tile(4205, 1_000.0, 9, 0.0), tile(4206, 1_000.0, 0, 9.0), tile(4207, None, 1, 9.0),
        tile(4201, 24_999.0, 2, 10.0, "mobile"),
    ]
    annual = spark.createDataFrame(rows, "x long, y long, avg_d_kbps double, tests long, pop_2020 double, year int, d_type string")
    annual = annual.select(quadkey_from_xy("x", "y", 13).alias("quadkey"), *annual.columns[2:])
    west, border, east = (x * 360 / 8192 - 180 for x in (4199.5, 4201.5, 4203.5))

    def box(a, b):
        return [[[[a, 0.0], [b, 0.0], [b, 20.0], [a, 20.0], [a, 0.0]]]]

    bounds = spark.createDataFrame(
        [(1, "B", box(border, east)), (2, "A", box(west, border))], "feature_id int, name_en string, geometry array<array<array<array<double>>>>"
    )
    found = {(r.d_type, r.tiles, r.population, r.tests, r.avg_d_mbps, tuple(r.countries)) for r in slow_areas(annual, bounds).collect()}
    assert found == {
        ("fixed", 3, 500.0, 11, 15.0, ("A", "B")),
        ("fixed", 1, 50.0, 9, 1.0, ()),
        ("mobile", 1, 10.0, 2, 24.999, ("A",)),
    }
