"""Idempotent per-batch output for ``foreachBatch`` sinks.

Each micro-batch writes into its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a failure replaces its earlier
attempt instead of adding to it; Spark's checkpoint decides which batch
runs next. The current table is the log reduced by key, the latest batch
winning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")


def read_log(spark: SparkSession, log_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """All batches written so far (empty with ``schema`` before the first).

    With ``before``, only batches of a lower number: what a batch that is
    run again wrote in its first attempt doesn't count.
    """
    try:
        log = spark.read.schema(f"{schema}, batch_id bigint").parquet(log_dir)
        return log if before is None else log.filter(F.col("batch_id") < before)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], f"{schema}, batch_id bigint")
        raise


def latest_by_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("__r", F.row_number().over(latest)).filter("__r = 1").drop("__r", "batch_id")
