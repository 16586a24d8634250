"""Leaderboard standings at the time of a game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from boardlake.operators.dedupe import keep_first


def boards_in_force(leaderboards: DataFrame, games: DataFrame) -> DataFrame:
    """Per game (``gameId``, ``at``) and tier: the latest leaderboard that isn't later than ``at``; of several, the greatest source file.

    A leaderboard is in force until its tier's next one. Games meet only
    the leaderboards that were in force at some time of their day, so no
    game is compared with all of them.
    """
    boards = keep_first(leaderboards.select("tier", "ingestion_timestamp", "source_file"), ["tier", "ingestion_timestamp"], [F.desc("source_file")])
    last = F.lit(games.agg(F.max("at")).first()[0]).cast("timestamp")
    following = F.lead("ingestion_timestamp").over(Window.partitionBy("tier").orderBy("ingestion_timestamp"))
    boards = boards.withColumn("next", following).filter(F.col("ingestion_timestamp") <= last)
    until = F.to_date(F.least(F.coalesce("next", last), last))
    by_day = boards.withColumn("day", F.explode(F.sequence(F.to_date("ingestion_timestamp"), until)))
    in_force = (F.col("ingestion_timestamp") <= F.col("at")) & (F.col("next").isNull() | (F.col("at") < F.col("next")))
    return games.withColumn("day", F.to_date("at")).join(by_day, "day").filter(in_force).select("gameId", "tier", "ingestion_timestamp", "source_file")


def standings_at_games(leaderboards: DataFrame, matches: DataFrame, participants: DataFrame) -> DataFrame:
    """Each known participant with the leaderboard standing they held when the game began, null if none.

    If both tiers list a player, the later leaderboard counts, then the
    one of the greater source file. A player listed twice in one has the
    standing of the first entry.
    """
    games = matches.filter("gameId is not null and gameCreation is not null").select("gameId", F.timestamp_millis("gameCreation").alias("at"))
    played = participants.filter("puuid is not null").select("gameId", "puuid", "placement").join(games.select("gameId"), "gameId")
    listed = leaderboards.select("source_file", F.posexplode("entries").alias("position", "entry")).filter("entry.puuid is not null").groupBy(
        "source_file", F.col("entry.puuid").alias("puuid")).agg(F.min_by("entry.leaguePoints", "position").alias("league_points"))
    # Only participants whom some leaderboard lists can have a standing, and a game has one leaderboard for each tier.
    known = played.join(listed.select("puuid").distinct(), "puuid", "left_semi").join(boards_in_force(leaderboards, games), "gameId").join(listed, ["source_file", "puuid"])
    standing = F.max(F.struct("ingestion_timestamp", "source_file", "tier", "league_points"))
    standings = known.groupBy("gameId", "puuid").agg(standing.alias("standing"))
    return played.join(standings, ["gameId", "puuid"], "left").select(
        "gameId", "puuid", "placement", "standing.tier", "standing.league_points", "standing.source_file")
