"""Spark session settings the jobs rely on.

All event times are handled in UTC. Adaptive execution is on so that skewed join
partitions are split at run time and small join sides are broadcast only when their
measured size is under the threshold.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


def build_session(master: str = "local[*]", app_name: str = "plumeline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests. The web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", os.environ.get("PLUMELINE_DRIVER_MEMORY", "8g")))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Make the session compute in UTC; the other settings are applied only if unset."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder the cluster names in ``spark.checkpoint.dir``;
    a cluster without one is an error, since a machine-local folder would not be seen
    by other executors. Only a local session without the setting (local runs and
    tests) takes a fresh folder under the system temp directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="plumeline-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small derived tables (alerts, faults, status events) that a report reads
    several times, so that the detection plan beneath them runs once. The copy is a
    reliable checkpoint, so it survives the loss of an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def over_all_cores(df):
    """``df`` dealt out evenly if its scan has fewer splits than the session has cores.

    For costly work on rows of a few unsplittable files or topic partitions. A scan with more
    splits than that, as of any large table, is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


_WRITTEN: list[str] = []


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df, label: str):
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Detection plans read their decoded readings several times (a per-slice summary
    beside each ordered window, several detectors over one calibration). Staging the
    decoded rows once turns each of those reads into a column-pruned Parquet scan
    instead of decoding the text again. This is the same table a landing job would
    keep; the staged copy also survives the loss of an executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"staged/{label}")
    df.write.parquet(path)
    _WRITTEN.append(path)
    return spark.read.parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def passing_stages(spark: SparkSession):
    """Deletes the copies that ``stage`` writes inside the block when it ends.

    For steps that write their result before the block ends, so that nothing reads the copies
    any more.
    """
    before = len(_WRITTEN)
    try:
        yield
    finally:
        for path in _WRITTEN[before:]:
            remove_written(spark, path)
        del _WRITTEN[before:]
