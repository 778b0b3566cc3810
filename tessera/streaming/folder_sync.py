"""Annual tiles kept in step with a delivery folder whose files may be rewritten in place.

A file stream never looks at a name twice, so it misses a file that was replaced
under its old name. Here the state of every file (its parts with their sizes and
modification times) is stored after each run. The next run compares the folder
with that list and rebuilds only the years and network types whose files are new,
rewritten or gone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.quadkey import POPULATION_ZOOM
from tessera.operators.rollup import annual_tiles_frame
from tessera.session import materialize
from tessera.sources import deliveries, files, layout

NEW, REWRITTEN, REMOVED, UNCHANGED = "new", "rewritten", "removed", "unchanged"
STATE = "source_file string, parts string, run long"


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, parts) for every delivery in ``folder``; only file metadata is read.

    A delivery is one Parquet file or a folder of part files.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "modificationTime", "length")
    name = F.regexp_extract("path", r"([0-9]{4}-[0-9]{2}-01_performance_[a-z]+_tiles\.parquet)", 1)
    part = F.concat_ws(" ", F.substring_index("path", "/", -1), "length", F.unix_micros("modificationTime"))
    return (
        found.withColumn("source_file", name)
        .where(F.col("source_file").rlike(deliveries.FILE_NAME_PATTERN))
        .groupBy("source_file")
        .agg(F.sha2(F.array_join(F.array_sort(F.collect_list(part)), "\n"), 256).alias("parts"))
    )


def _last_state(spark: SparkSession, state_path: str) -> tuple[DataFrame, int]:
    """The files as the latest complete run left them, and that run's number (0 before the first)."""
    try:
        runs = spark.read.schema(STATE).parquet(state_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STATE), 0
    last = runs.agg(F.max("run")).first()[0] or 0
    return runs.where(F.col("run") == last), last


def folder_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """(source_file, change, year, quarter, d_type) for every file that is in the folder or was there."""
    old = before.select("source_file", F.col("parts").alias("old_parts"))
    change = (
        F.when(F.col("old_parts").isNull(), NEW)
        .when(F.col("parts").isNull(), REMOVED)
        .when(F.col("parts") != F.col("old_parts"), REWRITTEN)
        .otherwise(UNCHANGED)
    )
    return now.join(old, "source_file", "full").select("source_file", change.alias("change"), *deliveries.period_columns())


def sync_annual_tiles(spark: SparkSession, folder: str, pop: DataFrame, out_path: str, state_path: str) -> DataFrame:
    """Bring the annual tiles at ``out_path`` up to date with ``folder``; returns what changed there.

    Only partitions of years and types with a changed file are rewritten; those
    that lost their last tile are emptied. The list of files is taken before
    they are read and stored last: a run that fails is repeated in full, and a
    file replaced in the meantime is noticed by the next one. A run that finds
    nothing to do writes nothing.
    """
    now = materialize(list_deliveries(spark, folder))
    before, last = _last_state(spark, state_path)
    changes = materialize(folder_changes(now, before))
    periods = {(r.year, r.d_type) for r in changes.where(F.col("change") != UNCHANGED).select("year", "d_type").distinct().collect()}
    if not periods:
        return changes
    remaining = changes.where(F.col("change") != REMOVED).select("source_file", "year", "d_type").collect()
    names = [r.source_file for r in remaining if (r.year, r.d_type) in periods]
    filled = set()
    if names:
        # The folder holds one version of each file, so there are no older ones to leave out.
        typed = deliveries.typed_tiles(layout.scan_files(spark, [f"{folder}/{name}" for name in names]))
        files.write_annual_tiles(annual_tiles_frame(typed, pop), out_path)
        filled = {(r.year, r.d_type) for r in typed.where("quadkey is not null").select("year", "d_type").distinct().collect()}
    emptied = [{"d_type": d_type, "year": year, "zoom": POPULATION_ZOOM} for year, d_type in sorted(periods - filled)]
    files.empty_partitions(spark, out_path, files.ANNUAL_TILES, emptied)
    now.withColumn("run", F.lit(last + 1).cast("long")).write.mode("append").parquet(state_path)
    return changes
