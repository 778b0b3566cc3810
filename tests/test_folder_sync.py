"""The folder sync notices files that are new, rewritten under their old name, or gone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.sources import files
from tessera.streaming.folder_sync import sync_annual_tiles


def test_only_changed_periods_are_rebuilt(spark, tmp_path):
    folder, out, state = (str(tmp_path / name) for name in ("deliveries", "annual", "state"))
    pop = spark.createDataFrame([("0" * 13, 5.0)], "quadkey string, pop_2020 double")

    def deliver(name, speed, tests, key="0" * 16):
        rows = spark.range(1).select(F.lit(key).alias("quadkey"), F.lit(speed).alias("avg_d_kbps"), F.lit(tests).cast("long").alias("tests"))
        rows.write.mode("overwrite").parquet(f"{folder}/{name}_tiles.parquet")

    def sync():
        found = sync_annual_tiles(spark, folder, pop, out, state)
        tiles = files.scan_annual_tiles(spark, out).select("year", "d_type", "avg_d_kbps", "tests", "pop_2020").collect()
        return {r.source_file[:7]: r.change for r in found.where("change != 'unchanged'").collect()}, {tuple(r) for r in tiles}

    deliver("2022-01-01_performance_fixed", "10", 1)
    deliver("2022-04-01_performance_fixed", 40.0, 1)  # a number here, text there
    deliver("2023-01-01_performance_mobile", "7", 2)
    first = {(2022, "fixed", 25.0, 2, 5.0), (2023, "mobile", 7.0, 2, 5.0)}
    assert sync() == ({"2022-01": "new", "2022-04": "new", "2023-01": "new"}, first)

    def written():
        return {p: os.stat(os.path.join(d, p)).st_mtime_ns for d, _, names in os.walk(out) for p in names if "year=2023" in d}

    untouched = written()
    assert sync() == ({}, first)
    deliver("2022-01-01_performance_fixed", "20", 1)
    assert sync() == ({"2022-01": "rewritten"}, {(2022, "fixed", 30.0, 2, 5.0), (2023, "mobile", 7.0, 2, 5.0)})
    assert written() == untouched
    # The only tile of 2023 disappears with its key, then the file itself.
    deliver("2023-01-01_performance_mobile", "7", 2, key=None)
    assert sync() == ({"2023-01": "rewritten"}, {(2022, "fixed", 30.0, 2, 5.0)})
    os.rename(f"{folder}/2023-01-01_performance_mobile_tiles.parquet", str(tmp_path / "withdrawn"))
    assert sync() == ({"2023-01": "removed"}, {(2022, "fixed", 30.0, 2, 5.0)})
    assert sync()[0] == {}
