"""Collection state and documents derived from the stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from boardlake.operators import collection as c
from boardlake.sources.tables import (
    LADDER_ENTRIES, LEADERBOARDS, MATCH_HISTORIES, MATCH_RESPONSES, PLAYER_DOCUMENTS,
    bronze_matches, read_table,
)

#: What tells whether a match document is loaded.
LOADED = "info struct<gameId bigint>, metadata struct<match_id string>"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PLAYER_DOCUMENTS)


def lol_mastery_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    wanted = c.ladder_player_ids(read_table(spark, tables_dir, LADDER_ENTRIES))
    return c.stored_documents(wanted, _docs(spark, tables_dir), c.MASTERY)


def lol_challenges_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    wanted = c.ladder_player_ids(read_table(spark, tables_dir, LADDER_ENTRIES))
    return c.stored_documents(wanted, _docs(spark, tables_dir), c.CHALLENGES)


def tft_leaderboard_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.tft_leaderboard_collection(read_table(spark, tables_dir, LEADERBOARDS), _docs(spark, tables_dir))


def tft_match_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.tft_match_collection(
        read_table(spark, tables_dir, MATCH_HISTORIES),
        read_table(spark, tables_dir, MATCH_RESPONSES),
        bronze_matches(spark, tables_dir, LOADED),
    )


def pending_requests(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Keys still pending per route, as one-column (key) DataFrames."""
    ladder_ids = c.ladder_player_ids(read_table(spark, tables_dir, LADDER_ENTRIES))
    docs = _docs(spark, tables_dir)
    mastery = c.pending_keys(ladder_ids, c.route_documents(docs, c.MASTERY), "puuid")
    challenges = c.pending_keys(ladder_ids, c.route_documents(docs, c.CHALLENGES), "puuid")
    league = tft_leaderboard_collection(spark, tables_dir).filter(~F.col("stored")).select("puuid")
    matches = tft_match_collection(spark, tables_dir).filter(F.col("state") == "pending").select(
        F.col("match_id").alias("key")
    )
    return {
        c.MASTERY: mastery.select(F.col("puuid").alias("key")),
        c.CHALLENGES: challenges.select(F.col("puuid").alias("key")),
        c.TFT_LEAGUE: league.select(F.col("puuid").alias("key")),
        c.MATCH_DETAILS: matches,
    }


def request_table(spark: SparkSession, tables_dir: str, base_url: str | None = None,
                  regional_url: str | None = None) -> DataFrame:
    """Request URLs of every pending key.

    Base URLs come from the arguments, else from the session settings
    ``boardlake.api.base_url`` and ``boardlake.api.regional_url``; a
    missing one fails the job.
    """
    base_url = base_url or spark.conf.get("boardlake.api.base_url", None)
    regional_url = regional_url or spark.conf.get("boardlake.api.regional_url", None)
    return c.request_table(pending_requests(spark, tables_dir), base_url, regional_url)


def api_response_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.api_response_summary(_docs(spark, tables_dir), read_table(spark, tables_dir, MATCH_RESPONSES))


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    histories = read_table(spark, tables_dir, MATCH_HISTORIES)
    return c.history_coverage(histories, tft_match_collection(spark, tables_dir))


def history_lookup_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.history_lookup_pending(
        read_table(spark, tables_dir, LEADERBOARDS), read_table(spark, tables_dir, MATCH_HISTORIES)
    )


def champion_mastery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.champion_mastery_rows(lol_mastery_collection(spark, tables_dir))


def player_league_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored league document of every player with a usable league response."""
    return c.route_documents(_docs(spark, tables_dir), c.TFT_LEAGUE)


def bronze_player_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.league_entry_rows(player_league_documents(spark, tables_dir))


def new_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.new_match_documents(read_table(spark, tables_dir, MATCH_RESPONSES), bronze_matches(spark, tables_dir, LOADED))


def bronze_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.match_load_summary(new_match_documents(spark, tables_dir))


def publishable_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored raw document as (name, content)."""
    stored_matches = (
        tft_match_collection(spark, tables_dir).filter(F.col("state") == "stored").select("match_id")
    )
    match_bodies = c.usable_match_responses(read_table(spark, tables_dir, MATCH_RESPONSES)).join(
        stored_matches, "match_id", "left_semi"
    )
    league = tft_leaderboard_collection(spark, tables_dir).filter(F.col("stored"))
    return c.raw_documents({
        c.MASTERY: lol_mastery_collection(spark, tables_dir).select(F.col("puuid").alias("key"), "body"),
        c.CHALLENGES: lol_challenges_collection(spark, tables_dir).select(F.col("puuid").alias("key"), "body"),
        c.TFT_LEAGUE: league.select(F.col("puuid").alias("key"), "body"),
        c.MATCH_DETAILS: match_bodies.select(F.col("match_id").alias("key"), "body"),
    })
