"""Rank rules of the report jobs on a small made-up summary.

Speeds are unweighted / weighted per country, features in alphabetical order;
E has 0.9 thousand tests and is not eligible; D has no 2022 row.
"""

from __future__ import annotations

import pytest

from tessera.plans.reports import leaderboard_frame, ranking_frame, weighting_impact_frame

SUMMARY = "country string, avg_d_mbps double, avg_d_mbps_w double, k_tests double, year int, d_type string"
BOUNDS = (
    "feature_id int, name_en string, region_wb string, pop_est bigint, gdp_md_est double, iso_n3 string, "
    "wb_a3 string, geometry array<array<array<array<double>>>>"
)


@pytest.fixture(scope="module")
def inputs(spark):
    rows = [
        ("A", 50.0, 40.0, 5.0, 2022, "fixed"), ("A", 90.0, 60.0, 5.0, 2023, "fixed"),
        ("B", 60.0, 30.0, 5.0, 2022, "fixed"), ("B", 70.0, 80.0, 5.0, 2023, "fixed"),
        ("C", 80.0, 70.0, 5.0, 2022, "fixed"), ("C", 70.0, 50.0, 5.0, 2023, "fixed"),
        ("D", 40.0, None, 5.0, 2023, "fixed"),
        ("E", 100.0, 100.0, 0.9, 2023, "fixed"),
    ]
    summary = spark.createDataFrame(rows, SUMMARY)
    feats = [(i + 1, c, "R", 2000000, None, "001", "XXX", []) for i, c in enumerate("ABCDE")]
    return summary, spark.createDataFrame(feats, BOUNDS)


def test_ordinal_ranks_and_shift(inputs):
    rows = ranking_frame(*inputs).where("scope = 'R' AND year = 2023").collect()
    got = {r["country"]: (r["rank_mbps"], r["rank_mbps_w"], r["rank_shift"]) for r in rows}
    assert got == {"A": (1, 2, 1), "B": (2, 1, -1), "C": (3, 3, 0), "D": (4, 4, 0)}
    assert {r["tests_per_1000"] for r in rows} == {2.5}


def test_average_ranks_and_change_on_last_year(inputs):
    rows = leaderboard_frame(*inputs).where("scope = 'R' AND year = 2023").collect()
    got = {(r["country"], r["metric"]): (r["rank"], r["rank_change"]) for r in rows}
    assert got[("A", "unweighted")] == (1.0, 2) and got[("A", "weighted")] == (2.0, 0)
    assert got[("B", "unweighted")] == (2.5, 0) and got[("B", "weighted")] == (1.0, 2)
    assert got[("C", "unweighted")] == (2.5, -1) and got[("C", "weighted")] == (3.0, -2)
    assert got[("D", "unweighted")] == (4.0, 0) and got[("D", "weighted")] == (None, 0)


def test_weighting_impact(inputs):
    rows = weighting_impact_frame(*inputs).where("scope = 'R' AND year = 2023").collect()
    got = {r["country"]: (r["deviation"], None if r["pct_diff"] is None else round(r["pct_diff"], 1)) for r in rows}
    assert got == {"A": (30.0, -33.3), "B": (10.0, 14.3), "C": (20.0, -28.6), "D": (None, None)}
    assert all(r["is_top"] for r in rows)
