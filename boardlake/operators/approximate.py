"""Approximate distinct counts and quantiles with stated error bounds.

``approx_count_distinct`` is HyperLogLog++: one fixed-size sketch per
group, merged map-side, so the cost does not grow with the number of
distinct players. The relative standard deviation is chosen so that the
stated bound is several standard deviations wide; small cardinalities
are counted almost exactly by the sketch's linear-counting range.
``percentile_approx`` keeps a bounded summary per group whose rank error
is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from boardlake.functions.time import utc_day_of_millis

DAILY_PLAYERS_RSD = 0.004
UNIT_REACH_RSD = 0.005
QUANTILE_ACCURACY = 1000


def approx_daily_players(participants: DataFrame, matches: DataFrame) -> DataFrame:
    days = matches.filter(F.col("game_datetime").isNotNull() & F.col("gameId").isNotNull()).select(
        "gameId", utc_day_of_millis(F.col("game_datetime")).alias("day")
    )
    games = days.groupBy("day").agg(F.countDistinct("gameId").alias("games"))
    players = participants.filter(F.col("puuid").isNotNull()).join(days, "gameId", "inner").groupBy("day").agg(
        F.approx_count_distinct("puuid", DAILY_PLAYERS_RSD).alias("players_estimate")
    )
    return games.join(players, "day", "left").select(
        "day", "games", F.coalesce("players_estimate", F.lit(0)).cast("bigint").alias("players_estimate")
    )


def approx_elimination_quantiles(participants: DataFrame) -> DataFrame:
    rows = participants.filter(F.col("time_eliminated").isNotNull())
    q = F.percentile_approx("time_eliminated", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("level").agg(F.count(F.lit(1)).alias("players"), q.alias("q")).select(
        "level", "players", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_unit_reach(units: DataFrame) -> DataFrame:
    return units.filter(F.col("puuid").isNotNull()).groupBy("character_id").agg(
        F.count(F.lit(1)).alias("boards"),
        F.approx_count_distinct("puuid", UNIT_REACH_RSD).cast("bigint").alias("players_estimate"),
    )
