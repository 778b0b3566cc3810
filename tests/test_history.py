"""Revisions, influence and effects on small made-up deliveries, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from tessera.functions.quadkey import quadkey_from_xy
from tessera.plans import history
from tessera.sources import tables

# The outline of country A.
BOX = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]


def day(n):
    return datetime.datetime(2023, 1, n, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def keys(spark):
    """Zoom-16 quadkeys: two different zoom-13 tiles in A, one at sea."""
    places = spark.createDataFrame([(4100, 4090), (4110, 4090), (5000, 4090)], "x long, y long")
    return [r.q + "000" for r in places.select(quadkey_from_xy("x", "y", 13).alias("q")).collect()]


@pytest.fixture(scope="module")
def country(spark):
    return spark.createDataFrame([(1, "A", None, BOX)], "feature_id int, name_en string, region_wb string, geometry array<array<array<array<double>>>>")


def test_revisions_follow_new_late_and_replaced_files(spark, keys, country):
    first, second, sea = keys

    def row(key, speed, tests, month, published):
        file = f"2022-{month:02d}-01_performance_fixed_tiles.parquet"
        return key, None, speed, None, None, None, None, tests, None, file, day(published)

    raw = spark.createDataFrame(
        [
            row(first, "10000", 1000, 1, 1),
            row(second, "40000", 1000, 4, 2),
            row(sea, "1", 5, 7, 3),  # changes nothing in A, which still has a row for that day
            row(first, " 20000 ", 3000, 1, 4), row(first, "n/a", None, 1, 4),
            row(None, "1", 1, 4, 5),  # the second quarter again, now without any usable row
        ],
        tables.SPEED_TILES,
    )
    pop = spark.createDataFrame([(first[:13], 30.0), (second[:13], 10.0)], "quadkey string, pop_2020 double")
    found = history.summary_revisions(raw, pop, country).orderBy("as_of").collect()
    assert [(r.country, r.year, r.d_type, r.revision, r.avg_d_mbps, r.avg_d_mbps_w, r.k_tests, r.change_mbps, r.is_current) for r in found] == [
        ("A", 2022, "fixed", 1, 10.0, 10.0, 1.0, None, False),
        ("A", 2022, "fixed", 2, 25.0, 17.5, 2.0, 15.0, False),
        ("A", 2022, "fixed", 3, 25.0, 17.5, 2.0, 0.0, False),
        ("A", 2022, "fixed", 4, 25.0, 25.0, 4.0, 0.0, False),
        ("A", 2022, "fixed", 5, 20.0, 20.0, 3.0, -5.0, True),
    ]


LOCATED = "country string, quadkey string, year int, d_type string, avg_d_kbps double, tests long, pop_2020 double"


def test_influence_leaves_each_tile_out(spark):
    rows = [
        ("A", "0", 2023, "fixed", 10_000.0, 1, 30.0), ("A", "1", 2023, "fixed", 20_000.0, 3, None),
        ("B", "0", 2023, "fixed", 5_000.0, 2, 1.0), ("B", "0", 2023, "fixed", 5_000.0, 2, 1.0), ("B", "2", 2023, "fixed", None, 0, 2.0),
    ]
    found = {(r.country, r.quadkey): tuple(r)[4:] for r in history.influence_of_tiles(spark.createDataFrame(rows, LOCATED)).collect()}
    assert found == {
        ("A", "0"): (0.25, 1.0, 17.5, 20.0, 10.0, None),
        ("A", "1"): (0.75, 0.0, 17.5, 10.0, 10.0, 10.0),
        # The tile lies in two features named B: it counts twice, and leaves entirely.
        ("B", "0"): (1.0, 0.5, 5.0, None, 2.5, 0.0),
        ("B", "2"): (0.0, 0.5, 5.0, 5.0, 2.5, 5.0),
    }


def test_effects_add_up_to_the_change(spark):
    rows = [
        ("A", "0", 2020, "fixed", 10_000.0, 1, None), ("A", "1", 2020, "fixed", 30_000.0, 1, None),
        ("A", "0", 2021, "fixed", 20_000.0, 1, None), ("A", "2", 2021, "fixed", 40_000.0, 3, None),
        ("A", "0", 2023, "fixed", 1.0, 1, None), ("A", "0", 2022, "fixed", 1.0, 0, None),
    ]
    found = history.decompose_changes(spark.createDataFrame(rows, LOCATED)).collect()
    # Means 20 and 35, so M is 27.5. Tile 0: shares 1/2 and 1/4, speeds 10 and 20.
    assert [tuple(r) for r in found] == [("A", "fixed", 2021, 15.0, 3.75, 3.125, 0.75 * 12.5 - 0.5 * 2.5)]
