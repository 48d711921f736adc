"""Session helpers: a configured local session and the shared storage root."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_CHECKPOINT_LOCK = threading.Lock()


def local_session(app_name: str = "ledgerline", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect.

    UTC session time zone (timestamps in the payload tables are instants),
    adaptive execution on, the web UI off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is required.  In
    local mode, where one machine is the whole cluster, a fresh folder is
    taken when the setting is absent and used for the rest of the session.
    """
    with _CHECKPOINT_LOCK:  # jobs may ask from several threads at once
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if not configured:
            configured = spark.sparkContext.getCheckpointDir()
        if configured:
            if spark.sparkContext.getCheckpointDir() is None:
                spark.sparkContext.setCheckpointDir(configured)
            return configured.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs")
        folder = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir()


def default_warehouse_root(spark: SparkSession) -> str:
    """Where jobs write bronze, silver, dead-letter and dimension tables when
    no explicit root is given: ``<checkpoint root>/warehouse``."""
    return f"{checkpoint_root(spark)}/warehouse"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage with a reliable checkpoint
    into ``spark.checkpoint.dir``.

    Used where a plan reads a frame in several branches (branches share work
    only when their subtrees are identical), where a job rewrites a table it
    reads, and where recomputation must not repeat side effects such as
    requests.  The checkpoint files survive the loss of an executor, unlike
    a cache."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
