"""Hand-computed cases for the rules that are easy to get wrong.

Inputs are tiny tables built here; their values are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.labels import deviation_label, rank_direction, speed_label
from tessera.functions.numbers import parse_measure, round_half_even
from tessera.functions.projection import equal_earth
from tessera.functions.quadkey import lonlat_to_quadkey, quadkey_point
from tessera.operators.binning import assign_class, equal_width_histogram, percentile_breaks
from tessera.operators.rollup import rollup_tiles
from tessera.operators.spatial import assign_points
from tessera.operators.weighting import weighted_speeds

TYPED = "quadkey string, avg_d_kbps double, avg_u_kbps double, avg_lat_ms double, tests bigint, devices bigint, quarter int"


def test_measure_text_parsing(spark):
    rows = [("12",), (" 75002 ",), ("21653.0",), ("",), ("NaN",), ("n/a",), ("-",), (None,), ("Infinity",), ("1d",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_measure("t")).collect()]
    assert got == [12.0, 75002.0, 21653.0, None, None, None, None, None, None, None]


def test_rollup_weights_by_tests_and_keeps_tests_of_missing_means(spark):
    rows = [
        ("2130", 10000.0, 1000.0, 10.0, 1, 1, 1),
        ("2131", 20000.0, 2000.0, 20.0, 3, 2, 1),
        ("2130", 40000.0, 4000.0, 40.0, 4, 2, 2),
        ("2120", None, 500.0, 50.0, 1, 1, 1),
        ("2121", 10000.0, 1500.0, 30.0, 1, 1, 2),
        ("2110", None, 100.0, 1.0, 2, 1, 1),
        ("2100", 5000.0, 500.0, 5.0, 0, 0, 1),
    ]
    df = spark.createDataFrame(rows, TYPED)
    got = {r["quadkey"]: r for r in rollup_tiles(df, [], zoom=3).collect()}
    assert got["213"]["avg_d_kbps"] == 28750 and got["213"]["avg_u_kbps"] == 2875
    assert got["213"]["avg_lat_ms"] == 28.75 and got["213"]["tests"] == 8 and got["213"]["devices"] == 5
    assert got["212"]["avg_d_kbps"] == 5000 and got["212"]["avg_u_kbps"] == 1000 and got["212"]["avg_lat_ms"] == 40
    assert got["211"]["avg_d_kbps"] == 0 and got["211"]["tests"] == 2
    assert got["210"]["avg_d_kbps"] is None and got["210"]["tests"] == 0


def test_rollup_in_two_stages_equals_fused(spark):
    rows = [(f"{i % 7}{i % 3}{i % 4}1", float(1000 + 37 * i), float(i), float(i % 11), i % 5, 1, i % 4 + 1) for i in range(200)]
    df = spark.createDataFrame(rows, TYPED)
    fused = {r["quadkey"]: r for r in rollup_tiles(df, [], zoom=2).collect()}
    quarterly = rollup_tiles(df, ["quarter"], zoom=3)
    second = {r["quadkey"]: r for r in rollup_tiles(quarterly, [], zoom=2).collect()}
    assert fused.keys() == second.keys()
    for k, a in fused.items():
        b = second[k]
        assert a["tests"] == b["tests"]
        if a["avg_d_kbps"] is None:
            assert b["avg_d_kbps"] is None
        else:
            assert math.isclose(a["avg_d_kbps"], b["avg_d_kbps"], rel_tol=1e-12)


def test_weighted_speeds_use_tested_population_only(spark):
    rows = [
        ("X", 100000.0, 800, 100.0),
        ("X", 20000.0, 100, 900.0),
        ("X", 50000.0, 50, None),
        ("Y", 30000.0, 250, None),
    ]
    df = spark.createDataFrame(rows, "country string, avg_d_kbps double, tests bigint, pop_2020 double")
    got = {r["country"]: r for r in weighted_speeds(df, ["country"]).collect()}
    assert (got["X"]["avg_d_mbps"], got["X"]["avg_d_mbps_w"], got["X"]["k_tests"]) == (88.9, 28.0, 1.0)
    assert (got["Y"]["avg_d_mbps"], got["Y"]["avg_d_mbps_w"], got["Y"]["k_tests"]) == (30.0, None, 0.2)


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (0.95,), (2.5,)], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 1)).collect()]
    assert got == [0.2, 0.4, 1.0, 2.5]
    assert [r[0] for r in df.select(round_half_even("v", 0)).collect()] == [0.0, 0.0, 1.0, 2.0]


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_point_in_polygon_edges_holes_overlaps_and_parts(spark):
    geom_a = [[_square(0, 0, 10, 10), _square(4, 4, 6, 6)]]
    geom_b = [[_square(8, 8, 12, 12)], [_square(20, 0, 22, 2)]]
    bounds = spark.createDataFrame(
        [(1, geom_a), (2, geom_b)], "feature_id int, geometry array<array<array<array<double>>>>"
    )
    pts = [("in", 1.0, 1.0), ("ray_on_edge", 2.0, 4.0), ("hole", 5.0, 5.0), ("outer_edge", 0.0, 5.0),
           ("hole_edge", 4.0, 5.0), ("vertex", 10.0, 0.0), ("overlap", 9.0, 9.0), ("part", 21.0, 1.0), ("sea", 15.0, 15.0)]
    points = spark.createDataFrame(pts, "name string, lon double, lat double")
    got = {}
    for r in assign_points(points, bounds, band_height=0.5).collect():
        got.setdefault(r["name"], set()).add(r["feature_id"])
    assert got == {"in": {1}, "ray_on_edge": {1}, "overlap": {1, 2}, "part": {2}}


def test_quadkey_points_and_encoding(spark):
    df = spark.createDataFrame([("213",)], "quadkey string")
    nw_lon, nw_lat = quadkey_point("quadkey", "nw")
    c_lon, c_lat = quadkey_point("quadkey", "center")
    r = df.select(nw_lon, nw_lat, c_lon, c_lat).first()
    assert r[0] == -45 and math.isclose(r[1], -40.979898, abs_tol=1e-6)
    assert r[2] == -22.5 and math.isclose(r[3], -55.776573, abs_tol=1e-6)
    back = df.select(lonlat_to_quadkey(F.lit(r[2]), F.lit(r[3]), 3)).first()[0]
    assert back == "213"


def test_encoding_keeps_leading_zeros_and_clips_the_poles(spark):
    df = spark.createDataFrame([(-180.0, 89.0), (180.0, -89.0), (0.001, 0.001)], "lon double, lat double")
    got = [r[0] for r in df.select(lonlat_to_quadkey("lon", "lat", 13)).collect()]
    assert got[0] == "0" * 13 and got[1] == "3" * 13 and len(got[2]) == 13


def test_equal_earth_known_points(spark):
    df = spark.createDataFrame([(180.0, 0.0), (0.0, 90.0), (10.0, 45.0)], "lon double, lat double")
    x, y = equal_earth(F.col("lon"), F.col("lat"))
    got = [(round(a, 2), round(b, 2)) for a, b in df.select(x, y).collect()]
    assert got == [(17243959.06, 0.0), (0.0, 8392927.6), (821804.15, 5466867.76)]


def test_decile_breaks_and_right_closed_classes(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 4, 8, 16)], "g int, v double")
    probs = [i / 10 for i in range(11)]
    breaks = percentile_breaks(df, ["g"], "v", probs).first()["breaks"]
    assert breaks == pytest.approx([1, 1.4, 1.8, 2.4, 3.2, 4, 5.6, 7.2, 9.6, 12.8, 16])
    vals = spark.createDataFrame([(float(v),) for v in (1, 2, 2.5, 3, 4)] + [(None,)], "v double")
    classes = [r[0] for r in vals.select(assign_class("v", F.array(*[F.lit(x) for x in (1.0, 2.0, 3.0)]), 0)).collect()]
    assert classes == [0, 0, 1, 1, None, None]


def test_histogram_bins_are_left_closed_with_a_closed_last_bin(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (0, 1, 2, 3, 4)] + [(1, None)], "g int, v double")
    got = [r["count"] for r in equal_width_histogram(df, ["g"], "v", bins=4).orderBy("bin").collect()]
    assert got == [1, 1, 1, 2]
    const = spark.createDataFrame([(1, 5.0), (1, 5.0)], "g int, v double")
    rows = equal_width_histogram(const, ["g"], "v", bins=20).orderBy("bin").collect()
    assert rows[0]["bin_lo"] == 4.5 and math.isclose(rows[-1]["bin_hi"], 5.5)
    assert [r["count"] for r in rows if r["count"]] == [2] and rows[10]["count"] == 2


def test_labels(spark):
    df = spark.createDataFrame([("Veloria", -37.4, 2, 45.0), ("Arda", 0.2, -3, None), ("Bel", -0.4, 0, 45.3)],
                               "c string, p double, r int, s double")
    got = df.select(deviation_label("c", "p"), rank_direction("r"), speed_label("s")).collect()
    assert [tuple(r) for r in got] == [
        ("Veloria (-37%)", "▲ 2", "45 Mbps"),
        ("Arda (0%)", "▼ 3", "No Data"),
        ("Bel (0%)", "➖", "45.3 Mbps"),
    ]


def test_tile_areas_cover_the_grid(spark):
    from tessera.functions.quadkey import EARTH_RADIUS_KM, MAX_LATITUDE, tile_area_km2

    df = spark.createDataFrame([(q,) for q in "0123"], "quadkey string")
    total = df.select(F.sum(tile_area_km2("quadkey"))).first()[0]
    want = 4 * math.pi * EARTH_RADIUS_KM**2 * math.sin(math.radians(MAX_LATITUDE))
    assert math.isclose(total, want, rel_tol=1e-6)
