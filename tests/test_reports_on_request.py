"""Single report requests against the full reports, and exports read back."""

from __future__ import annotations

import json
import math
import os

import pytest

from tessera.plans import reports, summaries
from tessera.sources import geojson, tables


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize(
    "choice",
    [dict(year=2022, d_type="fixed", region="World", weighted=True), dict(year=2023, d_type="mobile", region="Central Basin"), dict(year=1999, d_type="fixed", region="Nowhere")],
)
def test_a_request_equals_the_full_reports_cut_to_it(spark, data_root, choice):
    folder = os.path.join(data_root, "sf0.001")
    summary, bounds = tables.speed_summary(spark, folder), tables.boundaries(spark, folder)
    found = reports.report(summary, bounds, **choice)
    metric = "weighted" if choice.get("weighted") else "unweighted"
    scope = f"scope = '{choice['region']}' and d_type = '{choice['d_type']}'"
    year = f"{scope} and year = {choice['year']}"
    full = reports.ranking_table(spark, folder)
    assert rows(found.table, *full.columns) == rows(full.where(year), *full.columns)
    trend = ["country", "year", "speed", "rank", "latest"]
    assert rows(found.trend, *trend) == rows(reports.speed_trend(spark, folder).where(f"{scope} and metric = '{metric}'"), *trend)
    classes = reports.map_classes(spark, folder)
    assert rows(found.map, *classes.columns) == rows(classes.where(f"{year} and metric = '{metric}'"), *classes.columns)
    listed = reports.report_rows(summary, bounds, **choice)
    assert listed.count() == found.table.count() + found.trend.count() + found.map.count()
    assert listed.where("feature_id is null").count() == 0


def test_chosen_countries_and_cut(spark):
    summary = spark.createDataFrame(
        [("A", 9.0, 1.0, 5.0, 2023, "fixed"), ("B", 8.0, 2.0, 5.0, 2023, "fixed"), ("C", 7.0, 3.0, 5.0, 2023, "fixed")], tables.SPEED_SUMMARY
    )
    bounds = spark.createDataFrame([(i, c, "R", 1000, None, "001", None, None) for i, c in enumerate("ABCA", 1)], tables.BOUNDARIES)
    found = reports.report_rows(summary, bounds, 2023, "fixed", "R", weighted=True, countries=["C", "B", "B"], top=2).where("panel != 'map'")
    assert rows(found, "panel", "country", "feature_id", "speed", "rank") == [
        ("table", "A", 1, 1.0, 3), ("table", "B", 2, 2.0, 2), ("trend", "B", 2, 2.0, 2), ("trend", "C", 3, 3.0, 1),
    ]
    with pytest.raises(ValueError, match="network type"):
        reports.report(summary, bounds, 2023, "Fixed")


def test_income_gaps_need_a_line(spark):
    # Speed is exactly income to the power of one half in 2023; 2022 has two rows and 2021 equal incomes.
    def row(country, speed, year):
        return country, None, speed, 1.0, year, "fixed"

    summary = [row(c, math.sqrt(gdp), 2023) for c, gdp in (("A", 100), ("B", 400), ("C", 900))]
    summary += [row("A", 1.0, 2022), row("B", 2.0, 2022), row("D", 3.0, 2022)] + [row(c, 5.0, 2021) for c in ("A", "E", "F")]
    gdp = {"A": 100.0, "B": 400.0, "C": 900.0, "D": None, "E": 100.0, "F": 100.0}
    bounds = [(i, c, None, 1_000_000, g, "001", None, None) for i, (c, g) in enumerate(gdp.items(), 1)]
    found = reports.income_gaps(spark.createDataFrame(summary, tables.SPEED_SUMMARY), spark.createDataFrame(bounds, tables.BOUNDARIES))
    by_year = {2021: [], 2022: [], 2023: []}
    for r in found.orderBy("country").collect():
        by_year[r.year].append((r.country, r.expected_mbps and round(r.expected_mbps, 9), r.gap_pct))
    assert by_year[2023] == [("A", 10.0, 0.0), ("B", 20.0, 0.0), ("C", 30.0, 0.0)]
    assert by_year[2022] == [("A", None, None), ("B", None, None), ("D", None, None)]
    assert by_year[2021] == [("A", None, None), ("E", None, None), ("F", None, None)]


def test_geojson_is_one_valid_file_that_reads_back(spark, tmp_path):
    ring = [[0.1, 1e-7], [1.0, 0.30000000000000004], [179.99999999, 5.0], [0.1, 1e-7]]
    shapes = [(2, 'Ünï "q"\n,\\', [[ring]]), (1, None, [[ring, ring], [ring]]), (3, ",", None), (3, "", [])]
    df = spark.createDataFrame(shapes, "id int, name string, geometry array<array<array<array<double>>>>").repartition(3)
    path = str(tmp_path / "map")
    geojson.write_features(df, path, ["id", "name"], ["id", "name"])
    (part,) = [p for p in os.listdir(path) if p.startswith("part-")]
    with open(os.path.join(path, part), encoding="utf-8") as file:
        whole = json.load(file)
    assert [f["properties"] for f in whole["features"]] == [{"id": i, "name": n} for i, n in ((1, None), (2, shapes[0][1]), (3, ""), (3, ","))]
    assert whole["features"][1]["geometry"] == {"type": "Polygon", "coordinates": [ring]}
    back = geojson.read_features(spark, path, "id int, name string")
    assert rows(back, "id", "name", "geometry") == sorted(shapes, key=repr)


def test_summary_update_rejects_unknown_types(spark, tmp_path):
    with pytest.raises(ValueError, match="satellite"):
        summaries.update_country_summary(spark, "nowhere", str(tmp_path), [2023], ["mobile", "satellite"])
