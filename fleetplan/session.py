"""Spark session settings and lineage cutting.

Iterative operators (k-means, chunked admission) cut their lineage with
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared by all executors, so it
is read from the session; only a local session without one gets a fresh
scratch folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.fleetplan.work.dir"


def local_session(app: str = "fleetplan", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the operators are written for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.maxPlanStringLength", "200000")
        .config("spark.driver.memory", "16g")
        # Python workers import this package, wherever the session was started.
        .config("spark.executorEnv.PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative operators need a folder "
            "shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="fleetplan-ckpt-")
    sc.setCheckpointDir(folder)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.fleetplan.work.dir`` or one beside the checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # Spark checkpoints into a per-application folder below the configured one.
    base = os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))
    return base + "/fleetplan-work"


def on_all_cores(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` into two tasks for each core.

    Spark merges small partitions by their bytes. Where a few bytes take long,
    as folds over routes and writing many files do, that leaves cores idle.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
