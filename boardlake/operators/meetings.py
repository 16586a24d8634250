"""How every two players who met in a game fared against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def head_to_head(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per pair of players who met, the smaller id first.

    Games are joined with themselves by ``gameId``, so a player with very
    many games is spread like any other, and pairs are counted before they
    are shuffled. Missing and equal placements count for neither player.
    """
    players = participants.filter(F.col("gameId").isNotNull() & F.col("puuid").isNotNull())
    first = players.select("gameId", F.col("puuid").alias("player_a"), F.col("placement").alias("place_a"))
    second = players.select("gameId", F.col("puuid").alias("player_b"), F.col("placement").alias("place_b"))
    met = first.join(second, "gameId").filter("player_a < player_b").join(matches.select("gameId", "game_datetime"), "gameId", "left")
    return met.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("place_a") < F.col("place_b")).alias("a_ahead"),
        F.count_if(F.col("place_b") < F.col("place_a")).alias("b_ahead"), F.timestamp_millis(F.max("game_datetime")).alias("last_met"))
