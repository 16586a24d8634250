"""Full silver rebuild and the gold report, written as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from boardlake.operators import gold, silver
from boardlake.session import new_run_dir
from boardlake.sinks.tables import swap_table_files
from boardlake.sources.tables import bronze_matches

SILVER_DATABASE = "boardlake_silver"


def refresh_silver(spark: SparkSession, bronze: DataFrame, base_path: str,
                   database: str = SILVER_DATABASE) -> DataFrame:
    """Rebuild the five silver tables from all of bronze and report their row counts.

    Each table is written to a new folder under ``base_path`` and only then
    put in place of the one registered in ``database`` (created if absent),
    data and schema alike. Counts are read back from the written tables.
    """
    counts = []
    # Each table shuffles only its own columns: all boards, kept for all tables, would take far more room.
    for table, rows in silver.silver_tables(bronze, silver.players_with_boards(bronze)).items():
        path = swap_table_files(spark, rows, database, table, base_path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))
    report = counts[0]
    for frame in counts[1:]:
        report = report.unionByName(frame)
    return report


def silver_refresh(spark: SparkSession, tables_dir: str, database: str = SILVER_DATABASE) -> DataFrame:
    """Rebuild silver in ``database`` from the bronze table of ``tables_dir``."""
    return refresh_silver(spark, bronze_matches(spark, tables_dir), new_run_dir(spark, "silver"), database)


def gold_tables(matches: DataFrame, participants: DataFrame, units: DataFrame, unit_items: DataFrame,
                traits: DataFrame) -> dict[str, DataFrame]:
    return {
        "trait_popularity": gold.trait_popularity(traits),
        "unit_popularity": gold.unit_popularity(units),
        "unit_item_popularity": gold.unit_item_popularity(unit_items),
        "avg_game_length": gold.avg_game_length(matches),
        "trait_size_placement": gold.trait_size_placement(traits, participants),
        "trait_top4_rate": gold.trait_top4_rate(traits, participants),
        "trait_win_rate": gold.trait_win_rate(traits, participants),
        "unit_performance": gold.unit_performance(units, participants),
        "item_performance": gold.item_performance(unit_items, participants),
        "elimination_by_level": gold.elimination_by_level(participants),
    }


#: The aggregates of each silver table. Those of boards also read the participants, which come first.
AGGREGATES = {
    "tft_participants": ["elimination_by_level"],
    "tft_matches": ["avg_game_length"],
    "tft_units": ["unit_popularity", "unit_performance"],
    "tft_unit_items": ["unit_item_popularity", "item_performance"],
    "tft_traits": ["trait_popularity", "trait_size_placement", "trait_top4_rate", "trait_win_rate"],
}


def gold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver once, compute the ten gold aggregates from it, write them,
    and report each aggregate's row count. Everything lies in a folder of
    this run; registered tables stay as they are."""
    base = new_run_dir(spark, "gold")
    bronze = bronze_matches(spark, tables_dir)
    # Persisted tables stay partitioned by player, so the aggregates join them without a shuffle.
    tables = {name: rows.persist() for name, rows in silver.silver_tables(bronze, silver.players_with_boards(bronze)).items()}
    results = gold_tables(tables["tft_matches"], tables["tft_participants"], tables["tft_units"],
                          tables["tft_unit_items"], tables["tft_traits"])
    counts = []
    for table, names in AGGREGATES.items():
        tables[table].write.option("compression", "zstd").parquet(f"{base}/silver/{table}")
        for name in names:
            path = f"{base}/gold/{name}"
            results[name].write.mode("overwrite").parquet(path)
            counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("aggregate"), "row_count"))
        # No more than the participants and one other table are held at a time.
        if table != "tft_participants":
            tables[table].unpersist()
    tables["tft_participants"].unpersist()
    report = counts[0]
    for frame in counts[1:]:
        report = report.unionByName(frame)
    return report
