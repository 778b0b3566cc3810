"""Quarterly tile deliveries: periods from file names, current versions, typed measures.

Raw deliveries arrive as files named ``YYYY-MM-01_performance_TYPE_tiles.parquet``
(MM is 01, 04, 07 or 10 for quarters 1 to 4; TYPE is ``fixed`` or ``mobile``).
A file can be republished under the same name; the newest version replaces the
older one in full. The speed_tiles table records each row's file and the time
its version was published.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import parse_measure
from tessera.operators.joins import broadcast_if_small

log = logging.getLogger(__name__)

FILE_NAME_PATTERN = r"^([0-9]{4})-(01|04|07|10)-01_performance_(fixed|mobile)_tiles\.parquet$"
MEASURES = ("avg_d_kbps", "avg_u_kbps", "avg_lat_ms")
DEFAULT_YEARS = tuple(range(2019, 2025))
DEFAULT_TYPES = ("fixed", "mobile")
QUARTERS = (1, 2, 3, 4)


def file_name(year: int, quarter: int, d_type: str) -> str:
    """The delivered file name of one period."""
    return f"{year}-{3 * (quarter - 1) + 1:02d}-01_performance_{d_type}_tiles.parquet"


def period_columns(source_file: str | Column = "source_file") -> list[Column]:
    """year, quarter and d_type parsed from a delivered file name (null when it does not match)."""
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    matched = sf.rlike(FILE_NAME_PATTERN)
    year = F.when(matched, F.regexp_extract(sf, FILE_NAME_PATTERN, 1).cast("int"))
    month = F.regexp_extract(sf, FILE_NAME_PATTERN, 2).cast("int")
    quarter = F.when(matched, ((month - F.lit(1)) / F.lit(3)).cast("int") + F.lit(1))
    d_type = F.when(matched, F.regexp_extract(sf, FILE_NAME_PATTERN, 3))
    return [year.alias("year"), quarter.alias("quarter"), d_type.alias("d_type")]


def current_versions(raw: DataFrame) -> DataFrame:
    """One row per delivered file: its latest ``published_at`` and its period columns.

    A two-column aggregate combined map-side; its size is the number of
    delivered files, and the file name is parsed once per file, not per row.
    The result is checked for size and broadcast, so joining it to the raw
    rows filters superseded versions and adds the periods without a shuffle.
    """
    latest = raw.groupBy("source_file").agg(F.max("published_at").alias("published_at"))
    return broadcast_if_small(latest.select("source_file", "published_at", *period_columns("source_file")))


def current_rows(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Rows of the latest version of each file; older versions are superseded.

    Exact repeats within a version are kept.
    """
    versions = current_versions(raw) if versions is None else versions
    return raw.join(versions.select("source_file", "published_at"), ["source_file", "published_at"], "left_semi")


def typed_tiles(raw: DataFrame) -> DataFrame:
    """Period columns added and the three measures parsed from text to double.

    ``quadkey``, ``tests`` and ``devices`` keep their delivered values.
    """
    return raw.select(
        "quadkey",
        *[parse_measure(m).alias(m) for m in MEASURES],
        "tests",
        "devices",
        *period_columns("source_file"),
        "source_file",
        "published_at",
    )


def current_typed_tiles(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Current-version rows with periods (from the broadcast file table) and parsed measures."""
    versions = current_versions(raw) if versions is None else versions
    rows = raw.join(versions, ["source_file", "published_at"], "inner")
    return rows.select(
        "quadkey",
        *[parse_measure(m).alias(m) for m in MEASURES],
        "tests",
        "devices",
        "year",
        "quarter",
        "d_type",
        "source_file",
        "published_at",
    )


def select_periods(
    typed: DataFrame, years: Iterable[int] | None = None, d_types: Iterable[str] | None = None
) -> DataFrame:
    """Keep the requested years and network types (``None`` keeps all)."""
    out = typed.where(F.col("year").isNotNull())
    if years is not None:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    if d_types is not None:
        out = out.where(F.col("d_type").isin(list(d_types)))
    return out


def select_files(raw: DataFrame, years: Iterable[int], d_types: Iterable[str] = DEFAULT_TYPES) -> DataFrame:
    """Raw rows of the files of the requested years and types.

    The file names are spelled out, so that the filter reaches the Parquet scan.
    """
    return raw.where(F.col("source_file").isin([file_name(int(y), q, t) for y in years for q in QUARTERS for t in d_types]))


def typed_quarterly_tiles(raw: DataFrame) -> DataFrame:
    """Current-version rows with periods and numeric measures, one per delivered row."""
    return current_typed_tiles(raw).select(
        "quadkey", *MEASURES, "tests", "devices", "year", "quarter", "d_type"
    )


def expected_periods(
    spark: SparkSession, years: Iterable[int] = DEFAULT_YEARS, d_types: Iterable[str] = DEFAULT_TYPES
) -> DataFrame:
    """Every requested (year, quarter, d_type) with its expected file name."""
    rows = [(y, q, t, file_name(y, q, t)) for y in years for q in QUARTERS for t in d_types]
    return spark.createDataFrame(rows, "year int, quarter int, d_type string, source_file string")


def available_periods(
    spark: SparkSession,
    raw: DataFrame,
    years: Iterable[int] = DEFAULT_YEARS,
    d_types: Iterable[str] = DEFAULT_TYPES,
) -> DataFrame:
    """Per requested period: whether its file exists, its versions, current rows and latest time."""
    per_version = raw.groupBy("source_file", "published_at").agg(F.count(F.lit(1)).alias("rows"))
    per_file = per_version.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.max("published_at").alias("latest_published_at"),
        F.max_by("rows", "published_at").alias("current_rows"),
    )
    periods = expected_periods(spark, years, d_types)
    return (
        periods.join(broadcast_if_small(per_file), "source_file", "left")
        .select(
            "year",
            "quarter",
            "d_type",
            F.col("versions").isNotNull().alias("found"),
            F.coalesce("versions", F.lit(0)).alias("versions"),
            F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
            "latest_published_at",
        )
    )


def check_periods(
    spark: SparkSession,
    raw: DataFrame,
    years: Iterable[int] = DEFAULT_YEARS,
    d_types: Iterable[str] = DEFAULT_TYPES,
    versions: DataFrame | None = None,
) -> list[tuple[int, int, str]]:
    """Report requested periods without a file; fail only when none of them exists.

    Returns the missing periods. The check reads the per-file table (or only
    the file-name column) and brings back at most one row per requested
    period.
    """
    years, d_types = list(years), list(d_types)
    found_files = (versions if versions is not None else raw).select("source_file").distinct()
    periods = expected_periods(spark, years, d_types)
    missing = periods.join(found_files, "source_file", "left_anti").select("year", "quarter", "d_type")
    missing_rows = sorted(tuple(r) for r in missing.collect())
    if len(missing_rows) == len(years) * len(QUARTERS) * len(d_types):
        raise FileNotFoundError(f"no delivered file for any requested period: years {years}, types {d_types}")
    for y, q, t in missing_rows:
        log.warning("no delivered file for %s quarter %s %s", y, q, t)
    return missing_rows
