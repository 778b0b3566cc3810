"""Streaming refresh: any split into files, out-of-order versions and restarts give the batch result."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tessera.plans.summaries import country_summary_frame
from tessera.plans.tiles import annual_tiles_table, merge_annual_tiles
from tessera.sources import files, tables
from tessera.streaming import refresh


def _version_files(src: str) -> list[tuple[str, object, object]]:
    """One Arrow table per delivered file version, newest versions first for republished files."""
    t = pq.read_table(src)
    keys = sorted({(f, p) for f, p in zip(t["source_file"].to_pylist(), t["published_at"].to_pylist())},
                  key=lambda k: (k[0], -k[1].timestamp()))
    out = []
    for f, p in keys:
        mask = pc.and_(pc.equal(t["source_file"], f), pc.equal(t["published_at"], p))
        out.append((f, p, t.filter(mask)))
    return out


def _feed(folder: str, parts: list, start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, (_, _, part) in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"delivery-{start + i:04d}.parquet"))


def _rows(df, key):
    return sorted((tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key]).collect()),
                  key=lambda r: tuple(str(v) for v in r))


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="module")
def deliveries_split(data_root):
    parts = _version_files(tables.table_path(os.path.join(data_root, "odd"), "speed_tiles"))
    # Consecutive versions of a republished file land in different halves, so
    # across the tests a newer version arrives both before and after an older one.
    first = [p for i, p in enumerate(parts) if i % 2 == 0]
    second = [p for i, p in enumerate(parts) if i % 2 == 1]
    return first, second


def test_annual_refresh_with_restart_equals_batch(spark, data_root, tmp_path, deliveries_split):
    tables_dir = os.path.join(data_root, "odd")
    first, second = deliveries_split
    src, state, out = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "annual")
    pop = tables.pop_tiles(spark, tables_dir)
    _feed(src, first, 0)
    refresh.run_annual_refresh(spark, src, pop, state, out, max_files_per_trigger=7)
    _feed(src, second, len(first))
    refresh.run_annual_refresh(spark, src, pop, state, out, max_files_per_trigger=5)
    # A third run with nothing new changes nothing.
    refresh.run_annual_refresh(spark, src, pop, state, out)
    key = ["quadkey", "year", "d_type"]
    got = files.scan_annual_tiles(spark, out)
    want = annual_tiles_table(spark, tables_dir)
    _same(_rows(got, key), _rows(want.select(*got.columns), key))


def test_summary_refresh_rewrites_csv_and_equals_batch(spark, data_root, tmp_path, deliveries_split):
    tables_dir = os.path.join(data_root, "odd")
    first, second = deliveries_split
    src = str(tmp_path / "in")
    args = dict(
        pop=tables.pop_tiles(spark, tables_dir),
        boundaries=tables.boundaries(spark, tables_dir),
        state_path=str(tmp_path / "state"),
        annual_path=str(tmp_path / "annual"),
        summary_path=str(tmp_path / "summary"),
        csv_path=str(tmp_path / "csv"),
    )
    _feed(src, second, 0)
    refresh.run_summary_refresh(spark, src, max_files_per_trigger=10, **args)
    _feed(src, first, len(second))
    refresh.run_summary_refresh(spark, src, max_files_per_trigger=10, **args)
    csv_files = [f for f in os.listdir(args["csv_path"]) if f.endswith(".csv")]
    assert len(csv_files) == 1
    key = ["country", "year", "d_type"]
    got = files.read_summary_csv(spark, args["csv_path"])
    want = country_summary_frame(annual_tiles_table(spark, tables_dir), tables.boundaries(spark, tables_dir))
    _same(_rows(got, key), _rows(want.select(*got.columns), key))


def test_delivery_totals_with_restart(spark, data_root, tmp_path, deliveries_split):
    tables_dir = os.path.join(data_root, "odd")
    first, second = deliveries_split
    src, state, out = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "totals")
    _feed(src, first, 0)
    refresh.run_delivery_totals(spark, src, state, out, max_files_per_trigger=4)
    _feed(src, second, len(first))
    refresh.run_delivery_totals(spark, src, state, out, max_files_per_trigger=4)
    got = {r["source_file"]: r for r in refresh.delivery_totals_view(spark, out).collect()}
    raw = tables.speed_tiles(spark, tables_dir)
    whole = raw.groupBy("source_file", "published_at").count().collect()
    latest = {}
    for r in whole:
        if r["source_file"] not in latest or r["published_at"] > latest[r["source_file"]][0]:
            latest[r["source_file"]] = (r["published_at"], r["count"])
    assert set(got) == set(latest)
    for f, (p, n) in latest.items():
        assert got[f]["published_at"] == p and got[f]["rows"] == n
        assert got[f]["versions"] == sum(1 for r in whole if r["source_file"] == f)


def test_late_older_version_rewrites_nothing(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "odd")
    parts = _version_files(tables.table_path(tables_dir, "speed_tiles"))
    versions_per_file = {}
    for f, p, _ in parts:
        versions_per_file.setdefault(f, []).append(p)
    republished = next(f for f, ps in versions_per_file.items() if len(ps) > 1)
    newest_first = [x for x in parts if not (x[0] == republished and x[1] != max(versions_per_file[republished]))]
    older = [x for x in parts if x[0] == republished and x[1] != max(versions_per_file[republished])]
    src, state, out = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "annual")
    pop = tables.pop_tiles(spark, tables_dir)
    _feed(src, newest_first, 0)
    refresh.run_annual_refresh(spark, src, pop, state, out, max_files_per_trigger=20)

    def listing():
        found = {}
        for root, _, names in os.walk(out):
            if "zoom=" in root:
                found[os.path.relpath(root, out)] = sorted(n for n in names if n.endswith(".parquet"))
        return found

    before = listing()
    _feed(src, older, len(newest_first))
    refresh.run_annual_refresh(spark, src, pop, state, out)
    assert listing() == before
    key = ["quadkey", "year", "d_type"]
    got = files.scan_annual_tiles(spark, out)
    _same(_rows(got, key), _rows(annual_tiles_table(spark, tables_dir).select(*got.columns), key))


def test_merged_state_equals_batch_and_holds_few_folders(spark, data_root, tmp_path, deliveries_split):
    tables_dir = os.path.join(data_root, "odd")
    first, second = deliveries_split
    src, state, out = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "annual")
    pop = tables.pop_tiles(spark, tables_dir)
    for parts, start in ((second, 0), (first, len(second))):
        _feed(src, parts, start)
        refresh.run_annual_refresh(spark, src, pop, state, out, max_files_per_trigger=6, merge_after=2)
    key = ["quadkey", "year", "d_type"]
    got = files.scan_annual_tiles(spark, out)
    _same(_rows(got, key), _rows(annual_tiles_table(spark, tables_dir).select(*got.columns), key))
    sums = refresh.PartialSums(spark, state)
    periods = [(r["d_type"], r["year"]) for r in got.select("d_type", "year").distinct().collect()]
    folders = [sums._folders(period) for period in periods]
    assert any(merged for merged, _ in folders)
    assert all(len(merged) <= 1 and len(recent) < 2 for merged, recent in folders)


def test_replayed_batch_counts_once_before_and_after_a_merge(spark, tmp_path):
    sums = refresh.PartialSums(spark, str(tmp_path / "state"), merge_after=2)
    schema = (
        "d_type string, year int, source_file string, published_at timestamp, quadkey string, "
        "sum_avg_d_kbps double, sum_avg_u_kbps double, sum_avg_lat_ms double, tests long, devices long"
    )

    def batch(version, tests):
        return spark.createDataFrame([("fixed", 2023, "a", datetime(2023, version, 1), "0", 1.0, 1.0, 1.0, tests, 1)], schema)

    def total():
        return sums.current([("fixed", 2023)]).groupBy().sum("tests").scalar().alias("n")

    for batch_id, version, tests, expected in ((0, 4, 5, 5), (0, 4, 5, 5), (1, 5, 7, 7), (1, 5, 7, 7), (2, 5, 2, 9), (3, 4, 1, 9)):
        periods = sums.add(batch(version, tests), batch_id)
        assert spark.range(1).select(total()).first()["n"] == expected
        sums.merge(periods, batch_id)
        assert spark.range(1).select(total()).first()["n"] == expected


def test_published_files_get_name_and_time_from_the_file(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    parts = _version_files(tables.table_path(tables_dir, "speed_tiles"))
    latest = {}
    for f, p, part in parts:
        if f not in latest or p > latest[f][0]:
            latest[f] = (p, part)
    src = str(tmp_path / "published")
    os.makedirs(src)
    for f, (_, part) in latest.items():
        pq.write_table(part.drop(["source_file", "published_at"]), os.path.join(src, f))
    out = str(tmp_path / "annual")
    refresh.run_annual_refresh(spark, src, tables.pop_tiles(spark, tables_dir), str(tmp_path / "state"), out, 10)
    key = ["quadkey", "year", "d_type"]
    got = files.scan_annual_tiles(spark, out)
    _same(_rows(got, key), _rows(annual_tiles_table(spark, tables_dir).select(*got.columns), key))


def test_version_without_usable_rows_replaces_older_ones(spark, tmp_path):
    name = "2023-01-01_performance_fixed_tiles.parquet"
    schema = tables.SPEED_TILES
    older, newer = (datetime(2023, month, 1, tzinfo=timezone.utc) for month in (4, 5))

    def delivery(quadkey, published_at):
        values = {"quadkey": quadkey, "avg_d_kbps": "1000", "tests": 5, "devices": 2, "source_file": name, "published_at": published_at}
        return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)

    pop = spark.createDataFrame([], "quadkey string, pop_2020 double")
    versions = {"old": delivery("0231012301230123", older), "new": delivery(None, newer)}
    for first, second in (("old", "new"), ("new", "old")):
        src, state, out = (str(tmp_path / f"{first}-{kind}") for kind in ("in", "state", "annual"))
        for version, rows in ((first, 0 if first == "new" else 1), (second, 0)):
            versions[version].write.mode("append").parquet(src)
            refresh.run_annual_refresh(spark, src, pop, state, out)
            assert files.scan_annual_tiles(spark, out).count() == rows

    merged = str(tmp_path / "merged")
    merge_annual_tiles(spark, versions["old"], versions["old"], pop, merged)
    assert files.scan_annual_tiles(spark, merged).count() == 1
    merge_annual_tiles(spark, versions["old"].union(versions["new"]), versions["new"], pop, merged)
    assert files.scan_annual_tiles(spark, merged).count() == 0


def test_chosen_years_read_only_their_files(spark, data_root):
    plan = annual_tiles_table(spark, os.path.join(data_root, "odd"), years=[2023], d_types=["fixed"])
    assert "In(source_file, [2023-01-01_performance_fixed_tiles.parquet" in plan._jdf.queryExecution().toString()
