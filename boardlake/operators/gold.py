"""The ten gold aggregates over the silver tables.

Each is a plain ``groupBy`` (partial aggregation before the shuffle, so a
very popular trait or item is combined map-side) and, for the placement
statistics, an inner equi-join on (gameId, puuid) with participants.
Neither join side is broadcast: both grow with the number of games, and
adaptive execution switches to a broadcast only when a side proves small
at run time. Output names, including ``number_of_trait_appearence``, are
part of the published schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from boardlake.functions.numeric import round_double_mean_half_up, round_mean_half_up, round_ratio_half_up

PLAYER_KEY = ["gameId", "puuid"]


def with_placement(rows: DataFrame, participants: DataFrame) -> DataFrame:
    """Inner join of board rows with their player's placement; null keys never match."""
    return rows.join(participants.select(*PLAYER_KEY, "placement"), PLAYER_KEY, "inner")


def count_where(predicate: Column) -> Column:
    return F.count(F.when(predicate, 1))


def trait_popularity(traits: DataFrame) -> DataFrame:
    return (
        traits.groupBy(F.col("name").alias("trait_name"))
        .agg(F.count("name").alias("number_of_trait_appearence"))
        .orderBy(F.desc("number_of_trait_appearence"), F.asc("trait_name"))
    )


def unit_popularity(units: DataFrame) -> DataFrame:
    return (
        units.groupBy(F.col("character_id").alias("unit"))
        .agg(F.count(F.lit(1)).alias("appearances"))
        .orderBy(F.desc("appearances"), F.asc("unit"))
    )


def unit_item_popularity(unit_items: DataFrame) -> DataFrame:
    return (
        unit_items.groupBy(F.col("character_id").alias("unit"), F.col("item_name").alias("item"))
        .agg(F.count("item_name").alias("number_of_item_appearances"))
        .orderBy(F.asc("unit"), F.desc("number_of_item_appearances"), F.asc("item"))
    )


def avg_game_length(matches: DataFrame) -> DataFrame:
    """Mean game length in minutes, rounded half up, as ``decimal(10,2)``; always one row."""
    minutes = round_double_mean_half_up(F.col("game_length"), 2, divisor=60)
    return matches.agg(minutes.cast("decimal(10,2)").alias("avg_game_length"))


def trait_size_placement(traits: DataFrame, participants: DataFrame) -> DataFrame:
    return (
        with_placement(traits, participants)
        .groupBy(F.col("name").alias("trait_name"), "num_units")
        .agg(F.count(F.lit(1)).alias("appearances"), F.avg("placement").alias("avg_placement"))
        .orderBy("trait_name", "num_units")
    )


def _trait_rate(traits: DataFrame, participants: DataFrame, predicate: Column,
                count_name: str, rate_name: str) -> DataFrame:
    grouped = (
        with_placement(traits, participants)
        .groupBy(F.col("name").alias("trait_name"))
        .agg(F.count(F.lit(1)).alias("games_played"), count_where(predicate).alias(count_name))
    )
    return grouped.withColumn(
        rate_name, round_ratio_half_up(F.col(count_name), F.col("games_played"), 4)
    ).orderBy(F.desc(rate_name), F.asc("trait_name"))


def trait_top4_rate(traits: DataFrame, participants: DataFrame) -> DataFrame:
    return _trait_rate(traits, participants, F.col("placement") <= 4, "top4_count", "top4_rate")


def trait_win_rate(traits: DataFrame, participants: DataFrame) -> DataFrame:
    return _trait_rate(traits, participants, F.col("placement") == 1, "wins", "win_rate")


def _rounded_mean_placement() -> Column:
    return round_mean_half_up(F.sum("placement"), F.count("placement"), 2)


def unit_performance(units: DataFrame, participants: DataFrame) -> DataFrame:
    return (
        with_placement(units, participants)
        .groupBy("character_id")
        .agg(F.count(F.lit(1)).alias("appearances"), _rounded_mean_placement().alias("avg_placement"))
        .orderBy(F.asc("avg_placement"), F.asc("character_id"))
    )


def item_performance(unit_items: DataFrame, participants: DataFrame) -> DataFrame:
    return (
        with_placement(unit_items, participants)
        .groupBy("item_name")
        .agg(F.count(F.lit(1)).alias("total_uses"), _rounded_mean_placement().alias("avg_placement"))
        .orderBy(F.asc("avg_placement"), F.asc("item_name"))
    )


def elimination_by_level(participants: DataFrame) -> DataFrame:
    minutes = round_double_mean_half_up(F.col("time_eliminated"), 2, divisor=60)
    return (
        participants.groupBy("level")
        .agg(F.count(F.lit(1)).alias("players"), minutes.alias("avg_elimination_minute"))
        .orderBy("level")
    )
