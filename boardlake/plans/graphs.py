"""Community and crawl-distance jobs over shared games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlake.operators import collection, graphs
from boardlake.plans import silver
from boardlake.sources.tables import LEADERBOARDS, read_table


def player_copresence_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    participants = silver.silver_participants(spark, tables_dir, ["placement"])
    return graphs.connected_components(spark, participants)


def crawl_depth_from_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    participants = silver.silver_participants(spark, tables_dir, ["placement"])
    seeds = collection.leaderboard_player_ids(read_table(spark, tables_dir, LEADERBOARDS))
    return graphs.crawl_depth(spark, seeds, participants)
