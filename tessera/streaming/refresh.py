"""Incremental refresh of annual tiles and the country summary as deliveries arrive.

Raw tile rows are read with a file stream (``readStream``). Each micro-batch
is reduced, inside ``foreachBatch``, to partial sums per
(d_type, year, source_file, published_at, zoom-13 quadkey) and appended to a
state table under the run's folder, in a folder of its own batch id, so a
replayed batch overwrites its own output instead of counting twice. The
partial sums are algebraic: rows of one file version split across batches add
up to the same totals. Once a year and type has gathered ``MERGE_AFTER`` batches,
they are merged into one folder without the superseded file versions, so that
a long-running refresh doesn't read ever more state.

Then only the (year, d_type) partitions whose files gained their current
version in this batch are rebuilt from the state table: for each file only
the latest version counts, so a republished file replaces its older version
whichever arrives first, and an older version arriving late changes nothing.
Rebuilt partitions are written with dynamic partition overwrite; partitions
of other years and types are left untouched. Progress (which files have been
read) lives in the stream's checkpoint, so a stopped job resumes where it
stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.quadkey import POPULATION_ZOOM, parent_tile
from tessera.operators.joins import broadcast_if_small
from tessera.operators.rollup import MEASURES, finish_means, merge_sum_columns, weighted_sum_columns
from tessera.session import materialize, run_folder
from tessera.sources import deliveries, files, tables

PARTIAL_KEYS = ("d_type", "year", "source_file", "published_at", "quadkey")
MERGE_AFTER = 16

Period = tuple[str, int]


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def raw_tile_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """speed_tiles rows as a stream from the Parquet files under ``source_path``.

    ``source_path`` is a folder of delivery files, or a single Parquet file, in
    which case its folder is watched for files of that name only. Files may be
    exports of the speed_tiles table or deliveries as published (named
    ``YYYY-MM-01_performance_TYPE_tiles.parquet``, measures as text). The file
    source reads each file name once, so a delivery republished in place under
    the same name needs a batch rebuild (``build_annual_tiles``).
    """
    reader = spark.readStream.schema(tables.SPEED_TILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not _is_directory(spark, source_path):
        folder, _, name = source_path.rstrip("/").rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source_path)
    # Files laid out as published carry neither column: the file name is the
    # delivered file and its modification time the publication time.
    named = F.regexp_extract(F.col("_metadata.file_path"), r"([0-9]{4}-[0-9]{2}-01_performance_[a-z]+_tiles\.parquet)", 1)
    return stream.withColumns(
        {
            "source_file": F.coalesce(F.col("source_file"), F.when(named != "", named)),
            "published_at": F.coalesce(F.col("published_at"), F.col("_metadata.file_modification_time")),
        }
    )


def batch_partials(batch: DataFrame, zoom: int = POPULATION_ZOOM) -> DataFrame:
    """Partial rollup sums of one batch per file version and zoom-13 tile.

    Rows without a quadkey are kept as one group: they count for no tile, but a
    file version that has no others still replaces older ones.
    """
    typed = deliveries.select_periods(deliveries.typed_tiles(batch))
    typed = typed.withColumn("quadkey", parent_tile("quadkey", zoom))
    return typed.groupBy(*PARTIAL_KEYS).agg(*weighted_sum_columns())


def _batch_folders(spark: SparkSession, table: str, period: Period) -> dict[int, str]:
    """The folders that a state table holds for a (d_type, year), by batch id, from one listing."""
    d_type, year = period
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/d_type={d_type}/year={year}/batch_id=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return {int(f.getPath().getName().partition("=")[2]): f.getPath().toString() for f in found}


class PartialSums:
    """The stored partial sums of a refresh: recent batches, and older ones merged.

    A merged folder bears the id of the last batch in it and holds all that came
    before, so a reader takes the newest one and the batches after it. Folders
    that a merge made useless are removed if this object wrote them; those of
    earlier runs stay, unread.
    """

    def __init__(self, spark: SparkSession, state_path: str, merge_after: int = MERGE_AFTER):
        self.spark = spark
        self.recent, self.merged = f"{state_path}/partials", f"{state_path}/merged"
        self.merge_after = merge_after
        self.written: set[tuple[str, Period, int]] = set()

    def _write(self, table: str, sums: DataFrame, batch_id: int) -> list[Period]:
        """Store ``sums`` under ``batch_id`` and return the (d_type, year) they belong to."""
        (
            sums.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("d_type", "year", "batch_id")
            .parquet(table)
        )
        stored = self.spark.read.parquet(table).where(F.col("batch_id") == batch_id)
        periods = [(r["d_type"], int(r["year"])) for r in stored.select("d_type", "year").distinct().collect()]
        self.written |= {(table, period, batch_id) for period in periods}
        return periods

    def add(self, sums: DataFrame, batch_id: int) -> list[Period]:
        """Store the sums of one batch, over those of an earlier attempt at it; returns its (d_type, year) pairs."""
        return self._write(self.recent, sums, batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """The stored sums of one recent batch."""
        return self.spark.read.parquet(self.recent).where(F.col("batch_id") == batch_id)

    def _folders(self, period: Period) -> tuple[list[str], list[str]]:
        """The merged folder and the recent ones that together hold a period."""
        merged = _batch_folders(self.spark, self.merged, period)
        last = max(merged, default=-1)
        recent = _batch_folders(self.spark, self.recent, period)
        return [merged[last]] if merged else [], [path for batch, path in recent.items() if batch > last]

    def read(self, periods: list[Period]) -> DataFrame:
        """All sums of the given periods, of which there must be one at least."""
        folders = [self._folders(period) for period in periods]
        parts = []
        for table, paths in ((self.merged, [p for m, _ in folders for p in m]), (self.recent, [p for _, r in folders for p in r])):
            if paths:
                parts.append(self.spark.read.option("basePath", table).parquet(*paths))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def current(self, periods: list[Period]) -> DataFrame:
        """The sums of each file's latest version."""
        sums = self.read(periods)
        latest = sums.groupBy("source_file").agg(F.max("published_at").alias("published_at"))
        return sums.join(broadcast_if_small(latest), ["source_file", "published_at"], "left_semi")

    def merge(self, periods: list[Period], batch_id: int) -> None:
        """Merge those of ``periods`` that have gathered enough batches, up to ``batch_id``, the newest."""
        full = [period for period in periods if len(self._folders(period)[1]) >= self.merge_after]
        if not full:
            return
        merged = self.current(full).groupBy(*PARTIAL_KEYS).agg(*merge_sum_columns())
        self._write(self.merged, merged, batch_id)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.merged).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for table, period, batch in sorted(self.written):
            if period in full and (table == self.recent or batch < batch_id):
                fs.delete(path(f"{table}/d_type={period[0]}/year={period[1]}/batch_id={batch}"), True)
                self.written.discard((table, period, batch))


def rebuild_annual(spark: SparkSession, sums: PartialSums, touched: list[Period], pop: DataFrame, out_path: str) -> None:
    """Rebuild the annual tiles of the ``touched`` (d_type, year) partitions from the stored sums.

    A partition left without tiles is emptied.
    """
    if not touched:
        return
    current = sums.current(touched).where(F.col("quadkey").isNotNull())
    merged = finish_means(current.groupBy("quadkey", "year", "d_type").agg(*merge_sum_columns()))
    annual = merged.join(pop.select("quadkey", "pop_2020"), "quadkey", "left").select(
        "quadkey", *MEASURES, "tests", "devices", "pop_2020", "year", "d_type", F.lit(POPULATION_ZOOM).alias("zoom")
    )
    files.write_annual_tiles(annual, out_path)
    emptied = [{"d_type": d_type, "year": year, "zoom": POPULATION_ZOOM} for d_type, year in _without_rows(current, touched)]
    files.empty_partitions(spark, out_path, files.ANNUAL_TILES, emptied)


def _without_rows(df: DataFrame, periods: list[Period]) -> list[Period]:
    """Those (d_type, year) of ``periods`` that have no row in ``df``."""
    filled = {(r["d_type"], r["year"]) for r in df.select("d_type", "year").distinct().collect()}
    return [period for period in periods if period not in filled]


def _period_filter(periods: list[Period]):
    """A partition filter on (d_type, year) pairs, so state reads prune to those folders."""
    cond = F.lit(False)
    for d_type, year in periods:
        cond = cond | ((F.col("d_type") == d_type) & (F.col("year") == int(year)))
    return cond


def touched_partitions(batch: DataFrame, stored: DataFrame) -> list[Period]:
    """(d_type, year) of files whose current version got rows in this batch.

    A batch that only brings an older version of a file (published before the
    version already ``stored``) touches nothing. The result has at most one row
    per year and type.
    """
    batch_versions = batch.groupBy("d_type", "year", "source_file").agg(F.max("published_at").alias("_b"))
    stored_versions = stored.groupBy("source_file").agg(F.max("published_at").alias("_s"))
    fresh = batch_versions.join(stored_versions, "source_file", "left").where(
        F.col("_s").isNull() | (F.col("_b") >= F.col("_s"))
    )
    return [(r["d_type"], int(r["year"])) for r in fresh.select("d_type", "year").distinct().collect()]


class _AnnualRefresher:
    """The ``foreachBatch`` body: store partial sums, rebuild the touched partitions, merge old sums."""

    def __init__(
        self,
        spark: SparkSession,
        pop: DataFrame,
        sums: PartialSums,
        out_path: str,
        on_rebuilt: Callable[[list[Period]], None] | None = None,
    ):
        self.spark = spark
        self.pop = pop
        self.sums = sums
        self.out_path = out_path
        self.on_rebuilt = on_rebuilt

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        periods = self.sums.add(batch_partials(batch), batch_id)
        if not periods:
            return
        touched = touched_partitions(self.sums.batch(batch_id), self.sums.read(periods))
        rebuild_annual(self.spark, self.sums, touched, self.pop, self.out_path)
        if self.on_rebuilt is not None and touched:
            self.on_rebuilt(touched)
        self.sums.merge(periods, batch_id)


def run_annual_refresh(
    spark: SparkSession,
    source_path: str,
    pop: DataFrame,
    state_path: str,
    out_path: str,
    max_files_per_trigger: int | None = None,
    on_rebuilt: Callable[[list[Period]], None] | None = None,
    merge_after: int = MERGE_AFTER,
) -> None:
    """Consume every available delivery file once and bring ``out_path`` up to date.

    Uses ``trigger(availableNow=True)``: all files present at the start are
    processed (in batches of ``max_files_per_trigger`` files) and the query
    stops. Rerunning with the same ``state_path`` resumes from the checkpoint
    and reads only files not seen before. Stored sums are merged whenever a year
    and type has ``merge_after`` batches of them.
    """
    stream = raw_tile_stream(spark, source_path, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(_AnnualRefresher(spark, pop, PartialSums(spark, state_path, merge_after), out_path, on_rebuilt))
        .option("checkpointLocation", f"{state_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def refresh_annual_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual tiles kept current from speed_tiles read as a stream; returns the written tiles."""
    folder = run_folder(spark, "refresh_annual_tiles")
    out_path = f"{folder}/annual_tiles"
    run_annual_refresh(
        spark,
        tables.table_path(tables_dir, "speed_tiles"),
        tables.pop_tiles(spark, tables_dir),
        f"{folder}/state",
        out_path,
    )
    return files.scan_annual_tiles(spark, out_path)


def run_summary_refresh(
    spark: SparkSession,
    source_path: str,
    pop: DataFrame,
    boundaries: DataFrame,
    state_path: str,
    annual_path: str,
    summary_path: str,
    csv_path: str,
    max_files_per_trigger: int | None = None,
    years: Iterable[int] = deliveries.DEFAULT_YEARS,
) -> None:
    """Keep annual tiles, the per-slice summary table and the summary CSV current.

    After each batch, only the rebuilt (year, d_type) slices are recomputed
    from their annual partitions; the CSV is then rewritten from the summary
    table, which holds one row per country, year and type. The summary covers
    ``years``, the annual tiles all delivered ones; a batch without any of
    these years leaves the summary as it is.
    """
    from tessera.plans.summaries import country_summary_frame

    years = set(years)

    def on_rebuilt(touched: list[Period]) -> None:
        touched = [(d_type, year) for d_type, year in touched if year in years]
        if not touched:
            return
        annual = files.scan_annual_tiles(spark, annual_path).where(_period_filter(touched))
        summary = materialize(country_summary_frame(annual, boundaries))
        (
            summary.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("d_type", "year")
            .parquet(summary_path)
        )
        emptied = [{"d_type": d_type, "year": year} for d_type, year in _without_rows(summary, touched)]
        files.empty_partitions(spark, summary_path, files.SUMMARY, emptied)
        files.write_summary_csv(spark.read.schema(files.SUMMARY).parquet(summary_path), csv_path, mode="overwrite")

    run_annual_refresh(spark, source_path, pop, state_path, annual_path, max_files_per_trigger, on_rebuilt)


def refresh_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country summary kept current from speed_tiles read as a stream; the summary CSV
    is rewritten after each batch. Returns the CSV read back."""
    folder = run_folder(spark, "refresh_country_summary")
    csv_path = f"{folder}/summary_csv"
    run_summary_refresh(
        spark,
        tables.table_path(tables_dir, "speed_tiles"),
        tables.pop_tiles(spark, tables_dir),
        tables.boundaries(spark, tables_dir),
        f"{folder}/state",
        f"{folder}/annual_tiles",
        f"{folder}/summary",
        csv_path,
    )
    return files.read_summary_csv(spark, csv_path)


def run_delivery_totals(
    spark: SparkSession, source_path: str, state_path: str, out_path: str, max_files_per_trigger: int | None = None
) -> None:
    """Maintain per-version row and test totals with a streaming aggregation.

    The state store holds one row per (source_file, published_at); each batch
    writes the complete aggregate, which is small (one row per file version),
    as a new snapshot folder ``batch_id=N`` under ``out_path``; readers take the
    newest snapshot, so nothing is ever deleted and a replayed batch rewrites
    only its own snapshot.
    """
    stream = raw_tile_stream(spark, source_path, max_files_per_trigger)
    totals = stream.groupBy("source_file", "published_at").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce("tests", F.lit(0))).alias("tests")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_path)
        )

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{state_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def delivery_totals_view(spark: SparkSession, totals_path: str) -> DataFrame:
    """Per file: its latest version with that version's rows and tests, and the versions seen.

    Reads the newest snapshot of the streaming aggregate.
    """
    snapshots = spark.read.parquet(totals_path)
    per_version = snapshots.where(F.col("batch_id") == snapshots.select(F.max("batch_id")).scalar())
    return per_version.groupBy("source_file").agg(
        F.max("published_at").alias("published_at"),
        F.max_by("rows", "published_at").cast("bigint").alias("rows"),
        F.max_by("tests", "published_at").cast("bigint").alias("tests"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )


def stream_delivery_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per delivered file from speed_tiles read as a stream; a republished
    file replaces its older version's totals."""
    folder = run_folder(spark, "stream_delivery_totals")
    out_path = f"{folder}/totals"
    run_delivery_totals(spark, tables.table_path(tables_dir, "speed_tiles"), f"{folder}/state", out_path)
    return delivery_totals_view(spark, out_path)
