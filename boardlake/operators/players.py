"""Player histories: activity per day, stale match histories, play
sessions and display-name versions.

Ordered per-player logic (sessions, name versions) uses the bucketed
scans of ``boardlake.operators.sequences`` with a UTC day of play as the
bucket, so a player present in a large share of all games is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from boardlake.functions.text import file_key
from boardlake.functions.time import millis_to_timestamp, utc_day_of_millis
from boardlake.operators.sequences import previous_value, running_max

SESSION_GAP_MS = 1_800_000


def daily_player_activity(participants: DataFrame, matches: DataFrame) -> DataFrame:
    days = matches.filter(F.col("game_datetime").isNotNull() & F.col("gameId").isNotNull()).select(
        "gameId", utc_day_of_millis(F.col("game_datetime")).alias("day")
    )
    games = days.groupBy("day").agg(F.countDistinct("gameId").alias("games"))
    player_days = (
        participants.filter(F.col("puuid").isNotNull()).select("gameId", "puuid")
        .join(days, "gameId", "inner").select("day", "puuid").distinct()
    )
    players = player_days.groupBy("day").agg(F.count(F.lit(1)).alias("players"))
    firsts = player_days.groupBy("puuid").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_players")
    )
    return games.join(players, "day", "left").join(firsts, "day", "left").select(
        "day", "games",
        F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
        F.coalesce("new_players", F.lit(0)).cast("bigint").alias("new_players"),
    )


def history_owner(histories: DataFrame) -> DataFrame:
    """Match histories with the player taken from the file name."""
    return histories.withColumn("puuid", file_key(F.col("source_file")))


def stale_histories(histories: DataFrame, participants: DataFrame, matches: DataFrame) -> DataFrame:
    owners = history_owner(histories).select("puuid", "fetched_at")
    games = participants.filter(F.col("puuid").isNotNull()).select("gameId", "puuid").join(
        matches.filter(F.col("game_datetime").isNotNull()).select(
            "gameId", millis_to_timestamp(F.col("game_datetime")).alias("game_time")
        ),
        "gameId",
        "inner",
    )
    newer = owners.join(games, "puuid", "inner").filter(F.col("game_time") > F.col("fetched_at"))
    return newer.groupBy("puuid", "fetched_at").agg(
        F.count(F.lit(1)).alias("newer_games"), F.max("game_time").alias("latest_game")
    )


def _player_games(participants: DataFrame, matches: DataFrame, *required: str) -> DataFrame:
    times = matches.select("gameId", "gameCreation", "game_datetime")
    rows = participants.filter(F.col("puuid").isNotNull()).join(times, "gameId", "inner")
    for column in required:
        rows = rows.filter(F.col(column).isNotNull())
    return rows.withColumn("__day", utc_day_of_millis(F.col("gameCreation")))


def player_sessions(participants: DataFrame, matches: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions: a game opens one when it starts more than ``gap_ms`` after the
    latest end among the player's earlier games.

    Games are ordered by start, so the latest end of the current session
    and the latest end over all earlier games give the same decision: a
    running maximum, which the bucketed scan computes without a per-player
    window.
    """
    games = _player_games(participants, matches, "gameCreation", "game_datetime")
    order = [F.col("gameCreation"), F.col("gameId")]
    with_prev = running_max(games, "puuid", "__day", order, F.col("game_datetime"), "__prev_end", False)
    opens = F.col("__prev_end").isNull() | (F.col("gameCreation") > F.col("__prev_end") + F.lit(gap_ms))
    marked = with_prev.withColumn("__open", F.when(opens, F.col("gameCreation")))
    sessions = running_max(marked, "puuid", "__day", order, F.col("__open"), "__session", True)
    return sessions.groupBy("puuid", "__session").agg(
        millis_to_timestamp(F.min("gameCreation")).alias("session_start"),
        millis_to_timestamp(F.max("game_datetime")).alias("session_end"),
        F.count(F.lit(1)).alias("games"),
        F.avg("placement").alias("avg_placement"),
    ).drop("__session")


def player_name_versions(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per unbroken run of a player's games under one display name."""
    games = _player_games(participants, matches, "gameCreation", "riotIdGameName")
    order = [F.col("gameCreation"), F.col("gameId")]
    with_prev = previous_value(games, "puuid", "__day", order, "riotIdGameName", "__prev_name")
    starts = F.col("__prev_name").isNull() | (F.col("__prev_name") != F.col("riotIdGameName"))
    marked = with_prev.withColumn("__start", F.when(starts, F.struct("gameCreation", "gameId")))
    versions = running_max(marked, "puuid", "__day", order, F.col("__start"), "__version", True)
    grouped = versions.groupBy("puuid", "__version").agg(
        F.first("riotIdGameName").alias("name"),
        F.count(F.lit(1)).alias("games"),
    ).select("puuid", "name", millis_to_timestamp(F.col("__version.gameCreation")).alias("valid_from"),
             F.col("__version").alias("__version"), "games")
    following = Window.partitionBy("puuid").orderBy("__version")
    return grouped.select(
        "puuid", "name", "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        "games",
    )


def merge_name_history(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace the stored versions of every player in ``versions``.

    ``versions`` must hold all versions of its players, as a new name or a
    late game can close, shorten or split any stored one. Players that it
    lacks keep theirs. Merging the same input twice gives the same table.
    """
    kept = history.join(versions.select("puuid").distinct(), "puuid", "left_anti")
    return kept.unionByName(versions.select(*history.columns))
