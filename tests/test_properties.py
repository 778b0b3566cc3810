"""Properties that must hold for any input: round trips, conservation, invariance."""

from __future__ import annotations

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.quadkey import lonlat_to_quadkey, quadkey_from_xy, quadkey_point, tile_x, tile_y
from tessera.operators.binning import equal_width_histogram
from tessera.operators.quantiles import weighted_quantile
from tessera.operators.weighting import weighted_speeds
from tessera.plans.summaries import country_summary_frame
from tessera.plans.tiles import annual_tiles_table, zoom_pyramid_job
from tessera.sources import tables

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(st.integers(0, 8191), st.integers(0, 8191)), min_size=1, max_size=40))
def test_quadkey_encode_decode_and_centre_round_trip(spark, xy):
    df = spark.createDataFrame(xy, "x long, y long").withColumn("qk", quadkey_from_xy("x", "y", 13))
    lon, lat = quadkey_point("qk", "center")
    out = df.select("x", "y", "qk", tile_x("qk").alias("x2"), tile_y("qk").alias("y2"),
                    lonlat_to_quadkey(lon, lat, 13).alias("qk2")).collect()
    for r in out:
        assert len(r["qk"]) == 13 and (r["x2"], r["y2"]) == (r["x"], r["y"]) and r["qk2"] == r["qk"]


@SLOW
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60),
       st.integers(1, 25))
def test_histogram_counts_every_non_null_value_once(spark, values, bins):
    df = spark.createDataFrame([(1, v) for v in values], "g int, v double")
    rows = equal_width_histogram(df, ["g"], "v", bins=bins).collect()
    n = sum(v is not None for v in values)
    assert sum(r["count"] for r in rows) == n
    assert len(rows) == (bins if n else 0)


@SLOW
@given(st.lists(st.tuples(st.integers(1, 500_000), st.integers(0, 1000)), min_size=1, max_size=30),
       st.floats(1, 1e5, allow_nan=False))
def test_constant_population_gives_the_plain_tile_mean(spark, tiles, pop):
    rows = [("X", float(kbps), tests, pop) for kbps, tests in tiles]
    df = spark.createDataFrame(rows, "country string, avg_d_kbps double, tests long, pop_2020 double")
    got = weighted_speeds(df, ["country"]).first()["avg_d_mbps_w"]
    plain = sum(k for k, _ in tiles) / len(tiles) / 1000
    assert math.isclose(got, round(plain * 10) / 10, abs_tol=0.1 + 1e-9)


def test_tests_are_conserved_across_zooms(spark, data_root):
    pyramid = zoom_pyramid_job(spark, os.path.join(data_root, "odd"))
    totals = pyramid.groupBy("year", "d_type").agg(F.countDistinct("zoom").alias("z"),
                                                   F.min("tests").alias("lo"))
    per_zoom = pyramid.groupBy("zoom", "year", "d_type").agg(F.sum("tests").alias("t"))
    spread = per_zoom.groupBy("year", "d_type").agg(F.min("t").alias("a"), F.max("t").alias("b"))
    assert spread.where("a != b").count() == 0
    assert totals.where("z != 5").count() == 0


def test_repartitioning_changes_nothing(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    bounds = tables.boundaries(spark, tables_dir)
    annual = annual_tiles_table(spark, tables_dir)
    a = country_summary_frame(annual, bounds)
    b = country_summary_frame(annual.repartition(3, "year").sortWithinPartitions(F.rand(7)), bounds)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 50),
                          st.one_of(st.none(), st.floats(0, 100, allow_nan=False))), min_size=1, max_size=80),
       st.sampled_from([0.1, 0.5, 0.9, 1.0]))
def test_weighted_quantile_equals_brute_force(spark, rows, q):
    df = spark.createDataFrame([(g, float(v), w) for g, v, w in rows], "g string, v double, w double")
    got = {r["g"]: (r["total_weight"], r["quantile"]) for r in weighted_quantile(df, ["g"], "v", "w", q).collect()}
    want = {}
    for g in {g for g, _, _ in rows}:
        pairs = sorted((float(v), w) for gg, v, w in rows if gg == g and w is not None and w > 0)
        if not pairs:
            continue
        total = sum(w for _, w in pairs)
        per_value = {}
        for v, w in pairs:
            per_value[v] = per_value.get(v, 0.0) + w
        cum, answer = 0.0, None
        for v in sorted(per_value):
            if cum < q * total:
                answer = v
            cum += per_value[v]
        want[g] = (total, answer)
    assert got.keys() == want.keys()
    for g, (total, answer) in want.items():
        assert math.isclose(got[g][0], total, rel_tol=1e-9, abs_tol=1e-9) and got[g][1] == answer


def test_weighted_quantile_splits_a_hot_group(spark):
    ids = spark.range(20000)
    df = ids.select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.lit("cold")).alias("g"),
        (F.col("id") * 7919 % 10007).cast("double").alias("v"),
        F.lit(1.0).alias("w"),
    )
    ranged = df.groupBy("g", "v").agg(F.sum("w").alias("w")).repartitionByRange(8, "g", "v")
    parts = ranged.withColumn("p", F.spark_partition_id()).where("g = 'hot'").select("p").distinct().count()
    assert parts > 1
    got = {r["g"]: r["quantile"] for r in weighted_quantile(df, ["g"], "v", "w", 0.5, partitions=8).collect()}
    values = sorted(r["v"] for r in df.where("g = 'hot'").select("v").collect())
    assert got["hot"] == values[(len(values) + 1) // 2 - 1]
