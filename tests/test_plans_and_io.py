"""Plan shape, file round trips and the approximate jobs against exact counts."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.spatial import assign_tiles
from tessera.plans import summaries, tiles
from tessera.plans.tiles import annual_tiles_table, build_annual_tiles
from tessera.sources import deliveries, files, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_is_an_equi_join_without_python(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    annual = annual_tiles_table(spark, tables_dir)
    plan = _plan(assign_tiles(annual, tables.boundaries(spark, tables_dir)))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_no_python_evaluation_in_headline_plans(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    annual = annual_tiles_table(spark, tables_dir)
    summary = summaries.country_summary_frame(annual, tables.boundaries(spark, tables_dir))
    for df in (annual, summary):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tile_scan_reads_only_needed_columns(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(annual_tiles_table(spark, tables_dir))
    assert "ReadSchema: struct<quadkey:string,avg_d_kbps:string" in plan
    assert "tile:string" not in plan and "avg_lat_down_ms" not in plan


def test_partitioned_read_prunes_folders(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    typed = deliveries.select_periods(tiles.typed_quarterly_tiles(spark, tables_dir))
    path = str(tmp_path / "parts")
    files.write_partitioned_tiles(typed, path)
    back = files.scan_partitioned_tiles(spark, path, years=[2023], quarters=[2], d_types=["fixed"])
    plan = _plan(back)
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert back.count() == typed.where("year = 2023 AND quarter = 2 AND d_type = 'fixed'").count()


def test_annual_tiles_rewrite_replaces_only_written_partitions(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    path = str(tmp_path / "annual")
    full = build_annual_tiles(spark, tables_dir, path)
    n_all = full.count()
    again = build_annual_tiles(spark, tables_dir, path, years=[2024], d_types=["fixed"])
    n_part = again.count()
    assert n_part > 0
    assert files.scan_annual_tiles(spark, path).count() == n_all
    with pytest.raises(FileNotFoundError):
        build_annual_tiles(spark, tables_dir, str(tmp_path / "none"), years=[1990])
    with pytest.raises(ValueError):
        build_annual_tiles(spark, tables_dir, str(tmp_path / "fine"), zoom=14)


def test_summary_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up country names with commas, quotes, spaces and an empty string.
    rows = [
        ('Côte "North", Upper', 1.5, None, 0.2, 2020, "fixed"),
        ("  spaced  ", None, 2.0, 1.0, 2021, "mobile"),
        ("", 0.1, 0.1, 0.0, 2022, "fixed"),
    ]
    df = spark.createDataFrame(rows, files.SUMMARY)
    path = str(tmp_path / "csv")
    files.write_summary_csv(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    def order(r):
        return tuple(str(x) for x in r)

    back = sorted((tuple(r) for r in files.read_summary_csv(spark, path).collect()), key=order)
    assert back == sorted(rows, key=order)


def test_approximate_quantiles_within_rank_tolerance(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    got = summaries.tile_speed_quantiles_approx(spark, tables_dir)
    located = summaries.locate_tiles(annual_tiles_table(spark, tables_dir), tables.boundaries(spark, tables_dir))
    values = (
        located.where(F.col("avg_d_kbps").isNotNull())
        .groupBy("country", "year", "d_type")
        .agg(F.sort_array(F.collect_list("avg_d_kbps")).alias("v"))
    )
    joined = got.join(values, ["country", "year", "d_type"]).collect()
    assert joined
    for r in joined:
        v, n = r["v"], len(r["v"])
        assert r["tiles"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert ranks, (r[name], name)
            assert min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_boundary_codes_are_strict_integers(spark):
    from pyspark.errors import PySparkException

    from tessera.plans.catalog import boundary_attributes_frame

    schema = "feature_id int, name_en string, region_wb string, pop_est bigint, gdp_md_est double, iso_n3 string, wb_a3 string"
    good = spark.createDataFrame([(1, "A", None, 1, None, "004", None), (2, "B", "R", 2, 1.0, "-99", "BBB")], schema)
    assert [r["iso_n3"] for r in boundary_attributes_frame(good).orderBy("feature_id").collect()] == [4, -99]
    bad = spark.createDataFrame([(1, "A", None, 1, None, "4a", None)], schema)
    with pytest.raises(PySparkException):
        boundary_attributes_frame(bad).collect()


def test_incremental_merge_rewrites_only_touched_partitions(spark, data_root, tmp_path):
    from tessera.plans.tiles import annual_tiles_frame, merge_annual_tiles

    tables_dir = os.path.join(data_root, "odd")
    raw = tables.speed_tiles(spark, tables_dir)
    pop = tables.pop_tiles(spark, tables_dir)
    out = str(tmp_path / "annual")
    cutoff = F.lit("2023-01-01 00:00:00").cast("timestamp")
    before = raw.where(F.col("published_at") < cutoff)
    files.write_annual_tiles(annual_tiles_frame(deliveries.select_periods(deliveries.current_typed_tiles(before)), pop), out)

    def listing():
        found = {}
        for root, _, names in os.walk(out):
            parts = os.path.relpath(root, out)
            if "zoom=" in parts:
                found[parts] = sorted(n for n in names if n.endswith(".parquet"))
        return found

    first = listing()
    later = raw.where(F.col("published_at") >= cutoff)
    touched = {(r["d_type"], r["year"]) for r in later.select(*deliveries.period_columns()).distinct().collect()}
    merge_annual_tiles(spark, raw, later, pop, out)
    second = listing()
    for part, names in first.items():
        d_type = part.split("d_type=")[1].split("/")[0]
        year = int(part.split("year=")[1].split("/")[0])
        if (d_type, year) not in touched:
            assert second[part] == names, part
        else:
            assert second[part] != names, part
    want = annual_tiles_frame(deliveries.select_periods(deliveries.current_typed_tiles(raw)), pop)
    got = files.scan_annual_tiles(spark, out)
    assert got.count() == want.count()


def test_new_and_republished_deliveries_are_seen_in_the_same_session(spark, tmp_path):
    """A file added, and one republished, between two runs of a job both count in the second."""
    from datetime import datetime

    from tessera.plans import tiles
    from tessera.sources import tables

    def deliver(rows: list[tuple[int, str, datetime]]) -> None:
        data = [("0" * 16, None, "1000", "500", "20", None, None, n, 1, name, at) for n, name, at in rows]
        spark.createDataFrame(data, tables.SPEED_TILES).write.mode("append").parquet(f"{tmp_path}/speed_tiles.parquet")

    spark.createDataFrame([("0" * 13, 10.0)], tables.POP_TILES).write.parquet(f"{tmp_path}/pop_tiles.parquet")
    first, second = "2024-01-01_performance_fixed_tiles.parquet", "2025-01-01_performance_fixed_tiles.parquet"
    deliver([(5, first, datetime(2024, 4, 1))])
    assert [(r.year, r.tests) for r in tiles.annual_tiles(spark, str(tmp_path)).collect()] == [(2024, 5)]
    deliver([(7, first, datetime(2024, 5, 1)), (3, second, datetime(2025, 4, 1))])
    assert sorted((r.year, r.tests) for r in tiles.annual_tiles(spark, str(tmp_path)).collect()) == [(2024, 7), (2025, 3)]


def test_summary_csv_keeps_quotes_and_line_breaks(spark, tmp_path):
    """Names with quotes, commas and line breaks survive, also for other CSV readers."""
    import csv
    import glob

    from tessera.sources import files

    names = ['q"r, s', "two\nlines", "plain"]
    rows = [(name, 1.0, None, 2.0, 2024, "fixed") for name in names]
    df = spark.createDataFrame(rows, files.SUMMARY)
    files.write_summary_csv(df, f"{tmp_path}/summary")
    assert {r.country for r in files.read_summary_csv(spark, f"{tmp_path}/summary").collect()} == set(names)
    with open(glob.glob(f"{tmp_path}/summary/part-*")[0], newline="") as file:
        assert {row["country"] for row in csv.DictReader(file)} == set(names)


def test_measures_beyond_the_range_of_doubles_are_null(spark):
    from tessera.functions.numbers import parse_measure

    df = spark.createDataFrame([("1e999",), (" 12.0 ",), ("NaN",)], "m string")
    assert [r[0] for r in df.select(parse_measure("m")).collect()] == [None, 12.0, None]
