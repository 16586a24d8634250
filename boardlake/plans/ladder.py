"""Ladder snapshots and top-tier leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlake.operators import ladder, ladder_players, standings
from boardlake.plans import collection, silver
from boardlake.sources.tables import (
    COLLECTION_JOBS, LADDER_ENTRIES, LEADERBOARDS, read_table,
)


def ladder_snapshot_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder.ladder_snapshot_entries(
        read_table(spark, tables_dir, COLLECTION_JOBS), read_table(spark, tables_dir, LADDER_ENTRIES)
    )


def lol_ladder_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder.snapshot_player_ids(ladder_snapshot_entries(spark, tables_dir)).select(
        "queue", "tier", "division", "snapshot_ts", "snapshot_id", "puuid"
    )


def ladder_lp_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder.ladder_lp_changes(ladder_snapshot_entries(spark, tables_dir))


def ladder_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder.ladder_churn(ladder_snapshot_entries(spark, tables_dir))


def ladder_tier_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    participants = silver.silver_participants(spark, tables_dir, ["placement"])
    return ladder.ladder_tier_placement(ladder_snapshot_entries(spark, tables_dir), participants)


def participant_standing_at_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard standing of every participant when their game began."""
    return standings.standings_at_games(
        read_table(spark, tables_dir, LEADERBOARDS), silver.silver_matches(spark, tables_dir), silver.silver_participants(spark, tables_dir, ["placement"]))


def leaderboard_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder.leaderboard_entries(read_table(spark, tables_dir, LEADERBOARDS))


def leaderboard_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder.leaderboard_presence(leaderboard_entries(spark, tables_dir))


def leaderboard_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder.leaderboard_rank_changes(leaderboard_entries(spark, tables_dir))


def lol_player_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder_players.player_overview(
        ladder_snapshot_entries(spark, tables_dir), collection.champion_mastery_rows(spark, tables_dir), collection.lol_challenges_collection(spark, tables_dir))


def ladder_overall_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder_players.overall_ranks(ladder_snapshot_entries(spark, tables_dir))


def challenge_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladder_players.challenge_benchmarks(ladder_snapshot_entries(spark, tables_dir), collection.lol_challenges_collection(spark, tables_dir))
