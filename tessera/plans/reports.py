"""Report jobs over the published country summary and the boundary layer.

These produce, for every report slice at once (every year and network type of
the summary, and every scope: 'World' and each region), the tables behind the
rankings, trend charts, choropleth maps, leaderboards and weighting-impact
charts. Each job takes ``(spark, tables_dir)`` and reads ``speed_summary`` and
``boundaries``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.labels import deviation_label, range_label, rank_direction, speed_label
from tessera.functions.numbers import round_half_even, safe_divide
from tessera.operators.binning import (
    DECILE_PROBS,
    MAP_PROBS,
    assign_class,
    class_edges,
    equal_width_histogram,
    percentile_breaks,
)
from tessera.operators.ranking import average_rank, minmax_shade, ordinal_rank, rank_change, share_of_max
from tessera.operators.slices import (
    SLICE,
    WORLD,
    attach_regions,
    feature_period_grid,
    feature_scopes,
    filter_countries,
    filter_min_sample,
    filter_period,
    mask_low_sample,
    matched_slices,
    outer_slices,
    select_metric,
    sort_by_speed,
    sort_by_year_speed,
    top_n,
)
from tessera.session import run_folder
from tessera.sources import deliveries, geojson, tables

METRICS = {"unweighted": "avg_d_mbps", "weighted": "avg_d_mbps_w"}


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.speed_summary(spark, tables_dir), tables.boundaries(spark, tables_dir)


def tests_per_thousand(k_tests: str, pop_est: str) -> F.Column:
    """Tests per 1,000 people: 1000 * k_tests / (pop_est / 1000), one decimal half to even."""
    return round_half_even(
        safe_divide(F.lit(1000.0) * F.col(k_tests), F.col(pop_est).cast("double") / F.lit(1000.0))
    )


def ranking_frame(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Both ranks per slice; ties of the unweighted rank by feature order, of the weighted by that rank."""
    rows = matched_slices(summary, boundaries)
    rows = rows.withColumn("rank_mbps", ordinal_rank(SLICE, F.desc_nulls_last("avg_d_mbps"), F.asc("feature_id")))
    rows = rows.withColumn("rank_mbps_w", ordinal_rank(SLICE, F.desc_nulls_last("avg_d_mbps_w"), F.asc("rank_mbps")))
    return rows.select(
        "scope",
        "year",
        "d_type",
        "country",
        "rank_mbps",
        "avg_d_mbps",
        "rank_mbps_w",
        "avg_d_mbps_w",
        (F.col("rank_mbps_w") - F.col("rank_mbps")).cast("int").alias("rank_shift"),
        tests_per_thousand("k_tests", "pop_est").alias("tests_per_1000"),
    )


def ranking_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by test- and population-weighted speed in every slice, with the rank
    shift when weighting by population (positive is worse) and tests per 1,000 people."""
    return ranking_frame(*_inputs(spark, tables_dir))


def ranking_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking table cut to the ten fastest by test-weighted speed; the cut comes after
    ranking, so weighted ranks still refer to the whole slice."""
    return top_n(ranking_table(spark, tables_dir), 10, "rank_mbps")


def default_countries_frame(boundaries: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct names of each scope in binary order, with positions."""
    names = feature_scopes(boundaries).select("scope", "country").where(F.col("country").isNotNull()).distinct()
    ranked = names.withColumn("position", ordinal_rank(["scope"], F.asc("country")))
    return ranked.where(F.col("position") <= n).select("scope", "position", "country")


def default_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five countries a trend chart shows by default per scope: the alphabetically first."""
    return default_countries_frame(tables.boundaries(spark, tables_dir))


def trend_frame(rows: DataFrame, partition: list[str]) -> DataFrame:
    """Rank within each year of ``partition`` and flag the latest year of the selection.

    With no partition the latest year is one scalar subquery over the selection.
    """
    ranked = rows.withColumn(
        "rank", ordinal_rank([*partition, "year"], F.desc_nulls_last("speed"), F.asc("country"))
    )
    latest = F.max("year").over(Window.partitionBy(*partition)) if partition else rows.select(F.max("year")).scalar()
    return ranked.withColumn("latest", F.col("year") == latest)


def speed_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly speed and within-year rank of each scope's five default countries, per type and
    weighting, with the latest year flagged (latest of the whole selection)."""
    summary, boundaries = _inputs(spark, tables_dir)
    chosen = default_countries_frame(boundaries).select("scope", "country")
    rows = filter_min_sample(summary).join(chosen, "country", "inner")
    metric = F.explode(
        F.array(*[F.struct(F.lit(k).alias("metric"), F.col(v).alias("speed")) for k, v in METRICS.items()])
    ).alias("_m")
    long = rows.select("scope", "d_type", "country", "year", metric).select(
        "scope", "d_type", "_m.metric", "country", "year", "_m.speed"
    )
    out = trend_frame(long, ["scope", "d_type", "metric"])
    return out.select("scope", "d_type", "metric", "country", "year", "speed", "rank", "latest")


def trend_for_chosen_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly weighted speed and within-year rank of a chosen country list, fixed internet.

    The list here is the five alphabetically last published country names.
    """
    summary = tables.speed_summary(spark, tables_dir)
    chosen = summary.select("country").distinct().orderBy(F.desc("country")).limit(5)
    return trend_for_countries(summary, chosen, "fixed", "avg_d_mbps_w")


def trend_for_countries(summary: DataFrame, countries: DataFrame, d_type: str, metric: str) -> DataFrame:
    """Speed and rank by year for the countries in ``countries`` (a one-column table)."""
    rows = filter_countries(filter_min_sample(summary).where(F.col("d_type") == d_type), countries)
    out = trend_frame(rows.select("country", "year", F.col(metric).alias("speed")), [])
    return out.select("country", "year", "speed", "rank", "latest")


def metric_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of both speeds per slice, for axes and colour scales."""
    rows = matched_slices(*_inputs(spark, tables_dir))
    agg = rows.groupBy(*SLICE).agg(
        F.min("avg_d_mbps").alias("min_mbps"),
        F.max("avg_d_mbps").alias("max_mbps"),
        F.min("avg_d_mbps_w").alias("min_mbps_w"),
        F.max("avg_d_mbps_w").alias("max_mbps_w"),
        F.count(F.lit(1)).alias("countries"),
    )
    return agg.select(
        *SLICE,
        "min_mbps",
        "max_mbps",
        "min_mbps_w",
        "max_mbps_w",
        F.greatest("max_mbps", "max_mbps_w").alias("max_both"),
        "countries",
    )


def _metric_long(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per metric: 'unweighted' with avg_d_mbps and 'weighted' with avg_d_mbps_w, as ``value``."""
    return select_metric(df, keep, METRICS)


def map_values(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Per slice, metric and feature in scope: the eligible speed of its country, or null."""
    grid = feature_period_grid(summary, boundaries)
    vals = filter_min_sample(summary).select("country", "year", "d_type", "avg_d_mbps", "avg_d_mbps_w")
    joined = grid.join(vals, ["country", "year", "d_type"], "left")
    return _metric_long(joined, ["scope", "year", "d_type", "feature_id", "country"])


def map_breaks_frame(values: DataFrame) -> DataFrame:
    return percentile_breaks(values, [*SLICE, "metric"], "value", MAP_PROBS)


def map_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature in every slice and weighting with one of nine quantile classes and a
    popup label ('45.3 Mbps' or 'No Data')."""
    return map_classes_frame(*_inputs(spark, tables_dir))


def map_classes_frame(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    values = map_values(summary, boundaries)
    breaks = map_breaks_frame(values)
    joined = values.join(breaks, [*SLICE, "metric"], "left")
    return joined.select(
        *SLICE,
        "metric",
        "feature_id",
        "country",
        "value",
        assign_class("value", "breaks", base=1).alias("class"),
        speed_label("value").alias("label"),
    )


def map_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-class quantile breaks of the choropleth per slice and weighting."""
    return map_breaks_frame(map_values(*_inputs(spark, tables_dir))).select(*SLICE, "metric", "breaks")


def decile_rows(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Features in scope with a summary row of the period; speeds blanked below 1,000 tests."""
    joined = mask_low_sample(summary).join(feature_scopes(boundaries), "country", "inner")
    return joined.select(*SLICE, "feature_id", "country", "avg_d_mbps", "avg_d_mbps_w")


def decile_breaks_frame(rows: DataFrame) -> DataFrame:
    return percentile_breaks(_metric_long(rows, [*SLICE]), [*SLICE, "metric"], "value", DECILE_PROBS)


def decile_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature in scope classified into deciles of both speeds, low-sample speeds masked."""
    rows = decile_rows(*_inputs(spark, tables_dir))
    breaks = decile_breaks_frame(rows).groupBy(*SLICE).agg(
        F.max(F.when(F.col("metric") == "unweighted", F.col("breaks"))).alias("_b"),
        F.max(F.when(F.col("metric") == "weighted", F.col("breaks"))).alias("_bw"),
    )
    joined = rows.join(breaks, list(SLICE), "left")
    return joined.select(
        *SLICE,
        "feature_id",
        "country",
        "avg_d_mbps",
        assign_class("avg_d_mbps", "_b", base=0).alias("class_mbps"),
        "avg_d_mbps_w",
        assign_class("avg_d_mbps_w", "_bw", base=0).alias("class_mbps_w"),
    )


def decile_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decile class breaks of both speeds per slice, as used by the decile maps."""
    return decile_breaks_frame(decile_rows(*_inputs(spark, tables_dir))).select(*SLICE, "metric", "breaks")


def legend_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend entries of the map classes ('12-40 Mbps') and decile classes ('12 to 40')."""
    summary, boundaries = _inputs(spark, tables_dir)
    keys = [*SLICE, "metric"]
    maps = class_edges(map_breaks_frame(map_values(summary, boundaries)), keys, base=1)
    deciles = class_edges(decile_breaks_frame(decile_rows(summary, boundaries)), keys, base=0)
    out = maps.select(F.lit("map").alias("kind"), *keys, "class", "lo", "hi", range_label("lo", "hi", "map").alias("label"))
    out = out.unionByName(
        deciles.select(
            F.lit("decile").alias("kind"), *keys, "class", "lo", "hi", range_label("lo", "hi", "decile").alias("label")
        )
    )
    return out


def leaderboard_frame(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    rows = outer_slices(summary, boundaries)
    long = _metric_long(rows, [*SLICE, "country"])
    part = [*SLICE, "metric"]
    ranked = long.withColumn("rank", average_rank(part, "value"))
    prev = ranked.select(
        "scope",
        "d_type",
        "metric",
        "country",
        (F.col("year") + 1).alias("year"),
        F.col("rank").alias("_last_rank"),
    )
    joined = ranked.join(prev, ["scope", "year", "d_type", "metric", "country"], "left")
    joined = joined.withColumn("rank_change", rank_change("_last_rank", "rank"))
    joined = joined.withColumn("direction", rank_direction("rank_change"))
    joined = joined.withColumn("share_of_max", share_of_max(part, "value"))
    shaded = minmax_shade(joined, part, "value")
    return shaded.select(
        *SLICE, "metric", "country", "value", "rank", "rank_change", "direction", "shade", "share_of_max"
    )


def yoy_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboards of both speeds per slice: average ranks, change on last year, direction
    marker, five-step shade and bar length as a share of the slice maximum."""
    return leaderboard_frame(*_inputs(spark, tables_dir))


def weighting_impact_frame(summary: DataFrame, boundaries: DataFrame, top: int = 15) -> DataFrame:
    rows = outer_slices(summary, boundaries)
    a, w = F.col("avg_d_mbps"), F.col("avg_d_mbps_w")
    rows = rows.withColumn("deviation", F.abs(a - w)).withColumn(
        "pct_diff", safe_divide(w - a, a) * F.lit(100.0)
    )
    pos = ordinal_rank(SLICE, F.desc_nulls_last("deviation"), F.asc("country"))
    rows = rows.withColumn("is_top", pos <= top)
    label = F.when(F.col("is_top"), deviation_label("country", "pct_diff"))
    return rows.select(
        *SLICE, "country", "avg_d_mbps", "avg_d_mbps_w", "deviation", "pct_diff", "is_top", label.alias("label")
    )


def weighting_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and slice: gap and percent difference between population- and test-weighted
    speed, with the 15 largest gaps flagged and labelled ('Veloria (-37%)')."""
    return weighting_impact_frame(*_inputs(spark, tables_dir))


def weighting_impact_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-bin histogram of the percent difference across countries, per slice."""
    impact = weighting_impact_frame(*_inputs(spark, tables_dir))
    hist = equal_width_histogram(impact, list(SLICE), "pct_diff", bins=20)
    return hist.select(*SLICE, "bin", "bin_lo", "bin_hi", "count")


def region_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions ranked by pooled test- and population-weighted download speed per year and type.

    The speeds pool all tiles of a region's features (as in the region
    summary); ties of the unweighted rank go by region name, of the weighted
    rank by the unweighted rank.
    """
    from tessera.plans.summaries import region_summary

    regions = region_summary(spark, tables_dir)
    slice_cols = ["year", "d_type"]
    ranked = regions.withColumn(
        "rank_mbps", ordinal_rank(slice_cols, F.desc_nulls_last("avg_d_mbps"), F.asc("region"))
    ).withColumn("rank_mbps_w", ordinal_rank(slice_cols, F.desc_nulls_last("avg_d_mbps_w"), F.asc("rank_mbps")))
    return ranked.select(
        "year",
        "d_type",
        "region",
        "rank_mbps",
        "avg_d_mbps",
        "rank_mbps_w",
        "avg_d_mbps_w",
        (F.col("rank_mbps_w") - F.col("rank_mbps")).cast("int").alias("rank_shift"),
        "k_tests",
    )


@dataclass(frozen=True)
class Report:
    """The three panels of one report request, each with all its columns."""

    table: DataFrame
    trend: DataFrame
    map: DataFrame


def report(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int,
    d_type: str,
    region: str = WORLD,
    weighted: bool = False,
    countries: Iterable[str] | None = None,
    top: int | None = None,
) -> Report:
    """Ranking table, trend and map classes for one choice of year, network type, region and weighting.

    Every panel has the rows that the full report has for this choice. Only the
    trend depends on ``countries`` (by default the region's first five), and
    it ranks them among themselves. ``top`` cuts the table by its unweighted rank.
    """
    if d_type not in deliveries.DEFAULT_TYPES:
        raise ValueError(f"unknown network type: {d_type}")
    metric = "weighted" if weighted else "unweighted"
    column = METRICS[metric]
    in_scope = F.col("scope") == region
    table = filter_period(ranking_frame(summary, boundaries).where(in_scope), year, d_type)
    if countries is None:
        chosen = default_countries_frame(boundaries).where(in_scope)
    else:
        chosen = boundaries.sparkSession.createDataFrame([(c,) for c in set(countries)], "country string")
    classes = filter_period(map_classes_frame(summary, boundaries).where(in_scope & (F.col("metric") == metric)), year, d_type)
    return Report(
        table=sort_by_speed(table if top is None else top_n(table, top), column),
        trend=sort_by_year_speed(trend_for_countries(summary, chosen, d_type, column), "speed"),
        map=classes,
    )


def report_rows(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int,
    d_type: str,
    region: str = WORLD,
    weighted: bool = False,
    countries: Iterable[str] | None = None,
    top: int | None = None,
) -> DataFrame:
    """The panels of :func:`report` in one table, one row per entry.

    ``feature_id`` is the map feature's own, and elsewhere the smallest one of
    that name in the region.
    """
    found = report(summary, boundaries, year, d_type, region, weighted, countries, top)
    suffix = "_w" if weighted else ""
    named = feature_scopes(boundaries).where(F.col("scope") == region).groupBy("country").agg(F.min("feature_id").alias("feature_id"))
    nothing = F.lit(None).cast("int")
    ranked = found.table.select("country", "year", F.col(f"avg_d_mbps{suffix}").alias("speed"), F.col(f"rank_mbps{suffix}").alias("rank"))
    trend = found.trend.select("country", "year", "speed", "rank")
    listed = ranked.withColumn("panel", F.lit("table")).unionByName(trend.withColumn("panel", F.lit("trend")))
    return (
        listed.join(named, "country", "left")
        .select("panel", "country", "feature_id", "year", "speed", "rank", nothing.alias("class"))
        .unionByName(
            found.map.select(F.lit("map").alias("panel"), "country", "feature_id", "year", F.col("value").alias("speed"), nothing.alias("rank"), "class")
        )
    )


def selected_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of mobile internet in the Central Basin in 2023, unweighted, with its default countries."""
    return report_rows(*_inputs(spark, tables_dir), year=2023, d_type="mobile", region="Central Basin")


def income_gaps(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Each country's speed against what countries of similar income reach in its year and network type.

    A straight line is fitted by least squares to the logarithms of speed and
    of GDP per head. Its sums combine before the shuffle, one row for each year and type.
    """
    first = boundaries.groupBy(F.col("name_en").alias("country")).agg(F.min_by(F.struct("gdp_md_est", "pop_est"), "feature_id").alias("_f"))
    per_head = safe_divide(F.col("_f.gdp_md_est") * 1e6, F.col("_f.pop_est").cast("double"))
    rows = filter_min_sample(summary).join(first, "country").withColumn("gdp_per_head", per_head).drop("_f")
    # A logarithm of nothing is null, and such a row leaves the fit.
    income, speed = (F.when(F.col(c) > 0, F.ln(c)) for c in ("gdp_per_head", "avg_d_mbps_w"))
    fitted = income.isNotNull() & speed.isNotNull()
    x = F.when(fitted, income)
    lines = rows.groupBy("year", "d_type").agg(
        F.regr_slope(speed, income).alias("_slope"),
        F.avg(F.when(fitted, speed)).alias("_speed"),
        F.avg(x).alias("_income"),
        ((F.count(x) >= 3) & (F.min(x) < F.max(x))).alias("_holds"),
    )
    expected = F.when(F.col("_holds"), F.exp(F.col("_speed") + F.col("_slope") * (income - F.col("_income"))))
    return (
        rows.join(lines, ["year", "d_type"])
        .withColumn("expected_mbps", expected)
        .select(
            "country",
            "year",
            "d_type",
            "avg_d_mbps_w",
            "gdp_per_head",
            "expected_mbps",
            round_half_even((F.col("avg_d_mbps_w") / F.col("expected_mbps") - 1) * 100).alias("gap_pct"),
        )
    )


def speed_income_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted speed of each country against what its income would suggest."""
    return income_gaps(*_inputs(spark, tables_dir))


def map_geojson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boundaries with their published speeds, written as one GeoJSON file and read back."""
    summary, boundaries = _inputs(spark, tables_dir)
    path = f"{run_folder(spark, 'map_geojson_export')}/map_geojson"
    rows = attach_regions(boundaries, summary).join(boundaries.select("feature_id", "geometry"), "feature_id")
    geojson.write_features(rows, path, ["feature_id", *geojson.SPEED_PROPERTIES], order=["feature_id", "year", "d_type"])
    return geojson.read_features(spark, path, f"feature_id int, {', '.join(f'{c} {t}' for c, t in geojson.SPEED_PROPERTIES.items())}")
