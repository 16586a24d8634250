"""Jobs that write: incremental participant merge, bronze compaction,
quarantine tables and ladder snapshot files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from boardlake.operators import bronze as bronze_ops, ladder, silver
from boardlake.operators.dedupe import keep_first, latest_load_order
from boardlake.sinks.tables import append_partitions, swap_table_files

PROGRESS_SCHEMA = "ingestion_timestamp timestamp, table_path string"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


def merge_participants_by_run(spark: SparkSession, bronze: DataFrame, state_dir: str,
                              max_runs: int | None = None) -> DataFrame:
    """Upsert tft_participants one bronze load run at a time, oldest first.

    Each merged run writes a complete new version of the table and then
    appends (run, version path) to ``state_dir/progress``; a restart reads
    the progress table and continues with the first run not recorded. A
    later run's survivor always replaces an earlier row of the same key.
    The loop is over load runs (one per loading job), never over data.
    Returns the current table.
    """
    progress_path = f"{state_dir}/progress"
    progress = _read_or_empty(spark, progress_path, PROGRESS_SCHEMA)
    done = {r.ingestion_timestamp for r in progress.select("ingestion_timestamp").collect()}
    latest = progress.orderBy(F.desc("ingestion_timestamp")).limit(1).collect()
    table_path = latest[0].table_path if latest else None
    runs = [r.ingestion_timestamp for r in bronze.select("ingestion_timestamp").distinct()
            .orderBy("ingestion_timestamp").collect()]
    fields = ["puuid", *silver.PARTICIPANT_FIELDS]
    merged = 0
    for run in runs:
        if run in done:
            continue
        if max_runs is not None and merged >= max_runs:
            break
        rows = silver.explode_participants(bronze.filter(F.col("ingestion_timestamp") == F.lit(run)), fields)
        incoming = keep_first(rows, ["gameId", "puuid"], latest_load_order(F.col("position"))).select(
            "gameId", "puuid", *silver.PARTICIPANT_FIELDS, "ingestion_timestamp", "source_file")
        if table_path:
            current = spark.read.parquet(table_path)
            keys = incoming.select(F.col("gameId").alias("__g"), F.col("puuid").alias("__p"))
            kept = current.join(
                keys, (current["gameId"].eqNullSafe(keys["__g"])) & current["puuid"].eqNullSafe(keys["__p"]), "left_anti")
            incoming = kept.unionByName(incoming)
        table_path = f"{state_dir}/versions/{uuid.uuid4().hex}"
        incoming.write.parquet(table_path)
        spark.createDataFrame([(run, table_path)], PROGRESS_SCHEMA).write.mode("append").parquet(progress_path)
        merged += 1
    if table_path is None:
        return spark.createDataFrame([], silver.silver_participants(bronze).schema)
    return spark.read.parquet(table_path)


def compact_bronze_table(spark: SparkSession, database: str, table: str, base: str) -> str:
    """Replace ``database.table`` with its latest load per file, atomically.

    The compacted rows (all columns, nested schema unchanged) are written
    to a new folder first; only then does the catalog point the table at
    it. The previous files stay where they are.
    """
    current = spark.table(f"{database}.{table}")
    latest, _ = bronze_ops.compact_bronze(current)
    return swap_table_files(spark, latest, database, table, base)


def quarantine_corrupt_files(bronze: DataFrame, path: str) -> None:
    bronze_ops.bronze_corrupt_files(bronze).write.mode("overwrite").parquet(path)


def quarantine_failing_documents(bronze: DataFrame, path: str) -> None:
    bronze_ops.failing_documents(bronze_ops.match_document_checks(bronze)).write.mode("overwrite").parquet(path)


def save_ladder_snapshots(jobs: DataFrame, ladder_entries: DataFrame, out_dir: str) -> DataFrame:
    """Write kept entries per segment and snapshot, the sorted id list per
    snapshot, and the invalid snapshots; returns the invalid ones.

    Partitions are replaced dynamically, so saving a snapshot again
    rewrites its partition and adds no rows.
    """
    entries = ladder.ladder_snapshot_entries(jobs, ladder_entries)
    partitions = ["queue", "tier", "division", "snapshot_id"]
    append_partitions(entries, f"{out_dir}/entries", partitions)
    ids = ladder.snapshot_player_ids(entries).sortWithinPartitions(*partitions, "puuid")
    append_partitions(ids.drop("snapshot_ts"), f"{out_dir}/player_ids", partitions)
    invalid = ladder.invalid_snapshots(ladder.kept_entries(jobs, ladder_entries))
    invalid.write.mode("overwrite").parquet(f"{out_dir}/invalid_snapshots")
    return invalid
