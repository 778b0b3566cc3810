"""Session helpers: a local session for development and the shared work folder.

Jobs that write files (annual tiles, the summary CSV, streaming state) write
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be
shared storage that every executor and the driver can reach. Each run takes a
fresh sub-folder, so no job ever removes earlier output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "tessera", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Small but CPU-heavy stages (the point-in-polygon test) keep several
        # tasks instead of being coalesced into one by byte size.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    In local mode an unset folder is replaced by a fresh temporary one; on a
    cluster an unset folder is an error, because a machine-local folder would
    not be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    context_dir = current.get() if current.isDefined() else None
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None) or context_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="tessera-")
    if not context_dir:
        # DataFrame.checkpoint() writes below the context's folder; name the same place.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/tessera/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds two branches of a plan, so that
    its inputs are read once; it also cuts the lineage, so a lost executor
    recomputes from the checkpoint rather than from the raw scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
