"""Session settings and the shared work folder.

Jobs never pick a machine-local folder on a cluster: scratch tables, staged
profiles and default job outputs live under the checkpoint directory that the
cluster names (``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``).
Only a local session that has none, as in tests, gets a fresh temporary folder;
on a cluster a missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock (the data carries no zone), ANSI
# casts (bad text goes through try_* functions), and adaptive execution for
# runtime join selection, partition coalescing and skewed-join splitting.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",  # narrow rows: a shuffled MB takes ten or more in a sort
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One customer (a corporate card) may hold a tenth of all rows: joins split it, also where rows are then grouped by customer.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",  # a stored MB may hold 70,000 rows, which a task counts before they are shuffled
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str = "local[8]", app: str = "cardwash", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the job settings; the web UI stays off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


#: Stored bytes that one shuffle partition takes; small partitions are put together at run time.
PARTITION_BYTES = 4 << 20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def deal_widely(spark: SparkSession, stored_bytes: int) -> None:
    """Let shuffles begin with enough partitions for a table of this size, so that a task's memory does not grow with the table."""
    current = spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if stored_bytes > int(current) * PARTITION_BYTES:
        spark.conf.set(INITIAL_PARTITIONS, str(-(-stored_bytes // PARTITION_BYTES)))


def is_local(master: str) -> bool:
    """Whether driver and executors are one process and so share the machine's folders."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a fresh temporary one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not is_local(sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cardwash-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with :func:`work_dir`, once nothing reads it any more."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where several branches of a plan share an expensive input (a full
    deduplication, say): the branches then scan the staged columns they need
    instead of repeating the shuffle, and the lineage is cut, so a lost
    executor recomputes from the staged files.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
