"""Writing jobs: incremental merge with resume, compaction swap, snapshot reruns."""

from pyspark.sql import functions as F

from boardlake.operators import silver
from boardlake.plans.maintenance import compact_bronze_table, merge_participants_by_run, save_ladder_snapshots
from boardlake.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_by_run_resumes_and_equals_silver(spark, sf001, scratch):
    bronze = read_table(spark, sf001, "match_details")
    state = f"{scratch}/merge-state"
    merge_participants_by_run(spark, bronze, state, max_runs=2)
    merged = merge_participants_by_run(spark, bronze, state)
    assert _rows(merged) == _rows(silver.silver_participants(bronze))
    again = merge_participants_by_run(spark, bronze, state)
    assert _rows(again) == _rows(merged)


def test_compaction_keeps_every_file_and_silver(spark, sf001, scratch):
    bronze = read_table(spark, sf001, "match_details")
    spark.sql("CREATE SCHEMA IF NOT EXISTS test_bronze")
    bronze.write.mode("overwrite").option("path", f"{scratch}/bronze-copy").saveAsTable("test_bronze.match_details")
    compact_bronze_table(spark, "test_bronze", "match_details", f"{scratch}/bronze-versions")
    compacted = spark.table("test_bronze.match_details")
    assert compacted.select("source_file").distinct().count() == bronze.select("source_file").distinct().count()
    assert compacted.count() == compacted.select("source_file").distinct().count()
    assert compacted.schema == bronze.schema
    for build in silver.SILVER_TABLES.values():
        assert _rows(build(compacted)) == _rows(build(bronze))


def test_saving_a_snapshot_twice_adds_nothing(spark, sf001, scratch):
    jobs = read_table(spark, sf001, "collection_jobs")
    entries = read_table(spark, sf001, "ladder_entries")
    out = f"{scratch}/ladder"
    save_ladder_snapshots(jobs, entries, out)
    first = spark.read.parquet(f"{out}/entries").count()
    save_ladder_snapshots(jobs, entries, out)
    assert spark.read.parquet(f"{out}/entries").count() == first
    ids = spark.read.parquet(f"{out}/player_ids")
    assert ids.count() == ids.select("queue", "tier", "division", "snapshot_id", "puuid").distinct().count()
    assert ids.filter(F.col("puuid").isNull()).count() == 0
