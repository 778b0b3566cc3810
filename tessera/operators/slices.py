"""Report slices: scopes, eligible summary rows and one row per country.

A report slice is (scope, year, d_type), where the scope is a region or
'World'. All slices are computed in one plan: every feature is exploded into
the scopes it belongs to ('World' always, its region when it has one), and
windows and aggregates are partitioned by the slice columns. The summary has
one row per country, year and type, so slices are small and bounded by the
boundary layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small

WORLD = "World"
SLICE = ("scope", "year", "d_type")


def features(boundaries: DataFrame) -> DataFrame:
    """Attribute rows of the boundary layer, names normalised: country, region, pop_est."""
    return boundaries.select(
        "feature_id",
        F.col("name_en").alias("country"),
        F.col("region_wb").alias("region"),
        "pop_est",
    )


def scope_column(region: str | Column = "region") -> Column:
    """Explode into the scopes of a row: its region (if any) and 'World'."""
    r = F.col(region) if isinstance(region, str) else region
    return F.explode(F.array_compact(F.array(r, F.lit(WORLD)))).alias("scope")


def feature_scopes(boundaries: DataFrame) -> DataFrame:
    """One row per (scope, feature)."""
    f = features(boundaries)
    return f.select("*", scope_column("region"))


def filter_min_sample(summary: DataFrame, min_k_tests: float = 1.0) -> DataFrame:
    """Summary rows backed by at least ``min_k_tests`` thousand tests (null fails).

    ``k_tests`` is already rounded to one decimal, so 950 tests (0.95 thousand,
    published as 1.0) pass the default threshold.
    """
    return summary.where(F.col("k_tests") >= F.lit(float(min_k_tests)))


def first_match_per_country(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Within ``keys`` (which include the country), keep the row of the smallest feature_id.

    Rows without a feature sort after rows with one. ``min_by`` over a
    struct keeps the whole row in one combined aggregate.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(F.col("feature_id").isNull().alias("_null"), F.col("feature_id").alias("_fid"))
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def matched_slices(summary: DataFrame, boundaries: DataFrame, min_k_tests: float = 1.0) -> DataFrame:
    """Eligible summary rows joined to features by exact name, per scope; one row per country.

    Columns: scope, year, d_type, country, feature_id, pop_est and the speeds.
    """
    rows = filter_min_sample(summary, min_k_tests)
    joined = rows.join(feature_scopes(boundaries).drop("region"), "country", "inner")
    return first_match_per_country(joined, ["scope", "year", "d_type", "country"])


def outer_slices(summary: DataFrame, boundaries: DataFrame, min_k_tests: float = 1.0) -> DataFrame:
    """Like :func:`matched_slices`, but summary rows without a feature stay, in 'World' only."""
    rows = filter_min_sample(summary, min_k_tests)
    joined = rows.join(features(boundaries), "country", "left")
    scoped = joined.select("*", scope_column("region")).drop("region")
    return first_match_per_country(scoped, ["scope", "year", "d_type", "country"])


def summary_periods_array(summary: DataFrame) -> Column:
    """The distinct (year, d_type) pairs of the summary as one array value (a scalar subquery).

    The array is bounded by the number of published periods. It lets each
    feature be expanded into all periods with ``explode`` instead of a join.
    """
    periods = summary.select("year", "d_type").distinct()
    return periods.select(F.array_sort(F.collect_list(F.struct("year", "d_type")))).scalar()


def feature_period_grid(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """One row per (scope, feature, year, d_type) for every period of the summary."""
    grid = feature_scopes(boundaries).select("*", F.explode(summary_periods_array(summary)).alias("_p"))
    return grid.select(
        "scope", "feature_id", "country", "region", "pop_est", F.col("_p.year").alias("year"), F.col("_p.d_type").alias("d_type")
    )


def mask_low_sample(summary: DataFrame, min_k_tests: float = 1.0) -> DataFrame:
    """Every row kept, both speeds blanked where fewer than ``min_k_tests`` thousand tests back them."""
    low = F.col("k_tests") < F.lit(float(min_k_tests))
    return summary.withColumns(
        {c: F.when(low, F.lit(None)).otherwise(F.col(c)) for c in ("avg_d_mbps", "avg_d_mbps_w")}
    )


def filter_period(df: DataFrame, year: int, d_type: str, previous: bool = False) -> DataFrame:
    """Rows of one year (or, with ``previous``, of the year before) and network type."""
    y = int(year) - 1 if previous else int(year)
    return df.where((F.col("year") == F.lit(y)) & (F.col("d_type") == F.lit(d_type)))


def filter_region(df: DataFrame, region: str, column: str = "region") -> DataFrame:
    """Rows of one region; 'World' keeps every row, including rows without a region."""
    return df if region == WORLD else df.where(F.col(column) == F.lit(region))


def filter_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows whose country is in ``countries`` (a one-column table), by a left-semi join."""
    return df.join(countries.select("country"), "country", "left_semi")


def latest_year_rows(df: DataFrame, partition: Sequence[str] = ("d_type",)) -> DataFrame:
    """Rows of the latest year of the whole selection per ``partition`` (not per country).

    The latest years are one row per partition value, joined back by a
    left-semi join.
    """
    latest = df.groupBy(*partition).agg(F.max("year").alias("year"))
    return df.join(broadcast_if_small(latest), [*partition, "year"], "left_semi")


def select_metric(df: DataFrame, keep: Sequence[str], metrics: dict[str, str]) -> DataFrame:
    """One row per metric: ``metric`` holds its name and ``value`` its column's value."""
    m = F.explode(
        F.array(*[F.struct(F.lit(k).alias("metric"), F.col(v).alias("value")) for k, v in metrics.items()])
    ).alias("_m")
    return df.select(*keep, m).select(*keep, "_m.metric", "_m.value")


def attach_regions(boundaries: DataFrame, summary: DataFrame) -> DataFrame:
    """Every feature with the summary rows of its name (many to many); features without data stay."""
    return features(boundaries).join(summary, "country", "left")


def merge_boundaries_summary(boundaries: DataFrame, summary: DataFrame) -> DataFrame:
    """Features and summary rows matched by name, keeping unmatched rows of both sides."""
    return features(boundaries).join(summary, "country", "full")


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` has a value."""
    return df.where(F.col(column).isNotNull())


def drop_geometry(df: DataFrame) -> DataFrame:
    """The attribute columns of a boundary table."""
    return df.drop("geometry")


def sort_by_speed(df: DataFrame, column: str = "avg_d_mbps") -> DataFrame:
    """Fastest first, missing speeds last, ties by country."""
    return df.orderBy(F.desc_nulls_last(column), F.asc("country"))


def sort_by_year_speed(df: DataFrame, column: str = "avg_d_mbps") -> DataFrame:
    """Year ascending, then fastest first, missing last, ties by country."""
    return df.orderBy(F.asc("year"), F.desc_nulls_last(column), F.asc("country"))


def top_n(df: DataFrame, n: int = 10, rank_column: str = "rank_mbps") -> DataFrame:
    """Rows ranked ``n`` or better; the cut comes after ranking."""
    return df.where(F.col(rank_column) <= n)
