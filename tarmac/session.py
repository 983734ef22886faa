"""Session helpers.

All jobs work in UTC: feed times are epoch seconds, file names carry UTC
hours and stamps, and the warehouse dates are UTC days. The helpers here pin
the session time zone and locate the shared folder used to cut lineage and
to stage files that jobs write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "tarmac",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    AQE is on so that joins against small lookups become broadcast joins only
    when their measured size is under ``spark.sql.autoBroadcastJoinThreshold``
    (otherwise they stay sort-merge joins), skewed join partitions are split,
    and shuffle partitions are coalesced towards 128 MB, the same size as the
    scan splits, so a task's input fits executor memory without spilling.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.files.maxPartitionBytes", "128m")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every date in the data is a UTC day."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the setting is missing, intermediate data goes to a folder below the session's
    warehouse, which every executor can reach as well.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    Used where a plan would otherwise be recomputed by several actions or grow
    too deep; survives the loss of executors, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below a work folder and read it from there.

    Unlike a checkpoint, which is read in as many tasks as wrote it, a small table is then
    read in few tasks, and Spark knows its size when it chooses a join.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frees_shuffles(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a function of a DataFrame that runs many jobs: each job's shuffle files go when it ends.

    Otherwise they stay on disk until the driver happens to collect its garbage. The
    session's own setting holds again afterwards, also for the DataFrame returned.
    """
    @wraps(function)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        before = conf.get(SHUFFLE_CLEANUP_CONF, "false")
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            return function(df, *args, **kwargs)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, before)
    return run
