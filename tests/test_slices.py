"""Slice operators on a small made-up summary and boundary layer."""

from __future__ import annotations

import pytest

from tessera.operators import slices

SUMMARY = "country string, avg_d_mbps double, avg_d_mbps_w double, k_tests double, year int, d_type string"
BOUNDS = (
    "feature_id int, name_en string, region_wb string, pop_est bigint, gdp_md_est double, iso_n3 string, "
    "wb_a3 string, geometry array<array<array<array<double>>>>"
)


@pytest.fixture(scope="module")
def inputs(spark):
    summary = spark.createDataFrame(
        [
            ("A", 10.0, 9.0, 2.0, 2022, "fixed"),
            ("A", 12.0, None, 0.9, 2023, "fixed"),
            ("B", 12.0, 11.0, 1.0, 2023, "fixed"),
            ("C", None, 5.0, 3.0, 2023, "fixed"),
            ("Nowhere", 7.0, 7.0, 4.0, 2023, "fixed"),
            ("B", 3.0, 3.0, None, 2023, "mobile"),
        ],
        SUMMARY,
    )
    feats = spark.createDataFrame(
        [
            (1, "A", "North", 10, None, "001", None, []),
            (2, "B", "South", 20, None, "002", None, []),
            (3, "B", "North", 30, None, "003", None, []),
            (4, "C", None, 40, None, "004", None, []),
            (5, "D", "South", 50, None, "005", None, []),
        ],
        BOUNDS,
    )
    return summary, feats


def test_min_sample_and_mask(inputs):
    summary, _ = inputs
    kept = {(r["country"], r["year"], r["d_type"]) for r in slices.filter_min_sample(summary).collect()}
    assert kept == {("A", 2022, "fixed"), ("B", 2023, "fixed"), ("C", 2023, "fixed"), ("Nowhere", 2023, "fixed")}
    masked = {(r["country"], r["year"], r["d_type"]): r for r in slices.mask_low_sample(summary).collect()}
    assert masked[("A", 2023, "fixed")]["avg_d_mbps"] is None and masked[("A", 2023, "fixed")]["avg_d_mbps_w"] is None
    assert masked[("B", 2023, "mobile")]["avg_d_mbps"] == 3.0
    assert summary.count() == len(masked)


def test_matched_and_outer_slices_keep_the_first_feature(inputs):
    summary, feats = inputs
    matched = {(r["scope"], r["country"], r["year"]): r["feature_id"] for r in slices.matched_slices(summary, feats).collect()}
    assert matched[("World", "B", 2023)] == 2 and matched[("North", "B", 2023)] == 3
    assert ("World", "Nowhere", 2023) not in matched
    outer = {(r["scope"], r["country"], r["year"]): r["feature_id"] for r in slices.outer_slices(summary, feats).collect()}
    assert outer[("World", "Nowhere", 2023)] is None
    assert not any(s != "World" and c == "Nowhere" for s, c, _ in outer)


def test_period_region_and_country_filters(inputs):
    summary, feats = inputs
    attached = slices.attach_regions(feats, summary)
    assert attached.where("country = 'D'").count() == 1
    assert slices.filter_region(attached, "World").count() == attached.count()
    assert {r["country"] for r in slices.filter_region(attached, "South").collect()} == {"B", "D"}
    assert slices.filter_period(summary, 2023, "fixed", previous=True).count() == 1
    chosen = summary.sparkSession.createDataFrame([("B",)], "country string")
    assert {r["country"] for r in slices.filter_countries(summary, chosen).collect()} == {"B"}
    merged = slices.merge_boundaries_summary(feats, summary)
    assert merged.where("country = 'Nowhere' AND feature_id IS NULL").count() == 1
    assert merged.where("country = 'D' AND year IS NULL").count() == 1


def test_latest_year_and_sorting(inputs):
    summary, _ = inputs
    latest = slices.latest_year_rows(slices.filter_min_sample(summary))
    assert {(r["country"], r["year"]) for r in latest.collect()} == {("B", 2023), ("C", 2023), ("Nowhere", 2023)}
    order = [r["country"] for r in slices.sort_by_speed(slices.filter_period(summary, 2023, "fixed")).collect()]
    assert order == ["A", "B", "Nowhere", "C"]
    by_year = [(r["year"], r["country"]) for r in slices.sort_by_year_speed(summary.where("d_type = 'fixed'")).collect()]
    assert by_year[0] == (2022, "A")
    assert slices.drop_missing(summary, "avg_d_mbps_w").count() == 5
    long = slices.select_metric(summary, ["country", "year", "d_type"], {"u": "avg_d_mbps", "w": "avg_d_mbps_w"})
    assert long.count() == 2 * summary.count()
