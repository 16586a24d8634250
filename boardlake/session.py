"""Session construction and the shared folders a job may write to."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "boardlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Adaptive execution stays on so shuffle partitions coalesce and skewed
    joins split at run time; the session time zone is UTC because every
    day and hour boundary in the jobs is a UTC boundary.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is ``spark.checkpoint.dir`` when the cluster names one. Otherwise a
    folder under the SQL warehouse is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/boardlake-checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are already written.

    Spark does so once the driver has collected their plans as garbage,
    which may be long after. Jobs of many short steps call this now and
    then, or their files and plans pile up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
