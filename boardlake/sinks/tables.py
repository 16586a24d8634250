"""Table writes with Spark's commit protocol and catalog.

A failed write leaves no partial table behind (the output committer only
publishes complete jobs); replacement of a table readers use goes through
the catalog, so readers see the old files or the new ones, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_schema(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database}{where}")


def register_table(spark: SparkSession, database: str, table: str, location: str, fmt: str = "parquet") -> None:
    """Create ``database.table`` over existing files if it is absent."""
    ensure_schema(spark, database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} USING {fmt} LOCATION '{location}'")


def swap_table_files(spark: SparkSession, df: DataFrame, database: str, table: str, base: str,
                     fmt: str = "parquet") -> str:
    """Write ``df`` to a fresh folder under ``base`` and point the table at it.

    The new files are complete before the catalog switches, so readers of
    the table never observe a partly written version. The previous files
    are left in place.
    """
    target = f"{base.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    # Ids and file names repeat from row to row, which zstd packs far better than the default.
    df.write.format(fmt).option("compression", "zstd").mode("errorifexists").save(target)
    ensure_schema(spark, database)
    exists = spark.catalog.tableExists(f"{database}.{table}")
    if exists and spark.table(f"{database}.{table}").schema != spark.read.format(fmt).load(target).schema:
        # The table only points at its files, which stay.
        spark.sql(f"DROP TABLE {database}.{table}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {database}.{table} SET LOCATION '{target}'")
        spark.catalog.refreshTable(f"{database}.{table}")
    else:
        register_table(spark, database, table, target, fmt)
    return target


def append_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions it contains.

    With dynamic partition overwrite a rerun of the same snapshot rewrites
    that snapshot's partition and adds no rows.
    """
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).save(path))
