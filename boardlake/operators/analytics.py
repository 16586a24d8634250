"""Placement and popularity statistics over the silver tables.

All of them are joins on (gameId, puuid) and grouped aggregates, so they
scale like the gold queries: partial aggregation before every shuffle and
no broadcast of anything that grows with the games. Pair statistics build
the pairs inside one board (a board holds a bounded number of units and
traits under the game's rules) with array functions, so no self-join of
the board tables is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from boardlake.functions.time import millis_to_timestamp, utc_day_of_millis
from boardlake.operators.gold import PLAYER_KEY, count_where, with_placement



def _top4() -> Column:
    return F.col("placement") <= 4


def _win() -> Column:
    return F.col("placement") == 1


def _placement_stats(prefix_count: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias(prefix_count),
        F.avg("placement").alias("avg_placement"),
        (count_where(_top4()) / F.count(F.lit(1))).alias("top4_rate"),
    ]


def player_profile(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Per player: games, mean placement, top-four and first places, first and last game."""
    times = matches.select("gameId", "game_datetime")
    rows = participants.filter(F.col("puuid").isNotNull()).join(times, "gameId", "left")
    return rows.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("placement").alias("avg_placement"),
        count_where(_top4()).alias("top4"),
        count_where(_win()).alias("wins"),
        millis_to_timestamp(F.min("game_datetime")).alias("first_game"),
        millis_to_timestamp(F.max("game_datetime")).alias("last_game"),
    )


def top_players_by_top4_rate(profile: DataFrame, min_games: int = 20, top: int = 100) -> DataFrame:
    """The ``top`` players by top-four rate among those with ``min_games`` games or more.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``top`` rows per partition, so no task sees every player.
    """
    qualified = profile.filter(F.col("games") >= min_games).select(
        "puuid", "games", "top4", (F.col("top4") / F.col("games")).alias("top4_rate")
    )
    order = [F.desc("top4_rate"), F.desc("games"), F.asc("puuid")]
    best = qualified.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "puuid", "games", "top4", "top4_rate"
    )


def trait_tier_performance(traits: DataFrame, participants: DataFrame) -> DataFrame:
    return with_placement(traits, participants).groupBy(
        F.col("name").alias("trait_name"), "tier_current"
    ).agg(
        F.count(F.lit(1)).alias("games"),
        count_where(_top4()).alias("top4_count"),
        F.avg("placement").alias("avg_placement"),
    ).withColumn("top4_rate", F.col("top4_count") / F.col("games"))


def unit_star_performance(units: DataFrame, participants: DataFrame) -> DataFrame:
    return with_placement(units, participants).groupBy("character_id", "tier").agg(*_placement_stats("boards"))


def item_build_performance(unit_items: DataFrame, participants: DataFrame) -> DataFrame:
    """Per character and full item set ('+'-joined, code-point order)."""
    builds = (
        unit_items.filter(F.col("item_name").isNotNull())
        .groupBy("gameId", "puuid", "character_id")
        .agg(F.array_join(F.array_sort(F.collect_set("item_name")), "+").alias("build"))
    )
    return with_placement(builds, participants).groupBy("character_id", "build").agg(*_placement_stats("boards"))


def active_traits(traits: DataFrame) -> DataFrame:
    return traits.filter((F.col("tier_current") > 0) & F.col("name").isNotNull())


def comp_signature_performance(traits: DataFrame, participants: DataFrame) -> DataFrame:
    """Boards grouped by their sorted set of active traits written ``name:tier``."""
    signatures = active_traits(traits).groupBy("gameId", "puuid").agg(
        F.array_join(
            F.array_sort(F.collect_list(F.concat("name", F.lit(":"), F.col("tier_current").cast("string")))), ","
        ).alias("signature")
    )
    boards = participants.select("gameId", "puuid", "placement").alias("p").join(
        signatures.alias("s"),
        (F.col("p.gameId") == F.col("s.gameId")) & F.col("p.puuid").eqNullSafe(F.col("s.puuid")),
        "left",
    ).select(F.coalesce(F.col("s.signature"), F.lit("")).alias("signature"), F.col("p.placement").alias("placement"))
    return boards.groupBy("signature").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("placement").alias("avg_placement"),
        (count_where(_top4()) / F.count(F.lit(1))).alias("top4_rate"),
        count_where(_win()).alias("wins"),
    )


def _pairs_per_board(rows: DataFrame, value: str, first: str, second: str) -> DataFrame:
    """Every unordered pair of distinct ``value``s on a board, ``first`` < ``second``."""
    sets = rows.groupBy(*PLAYER_KEY).agg(F.array_sort(F.collect_set(value)).alias("vals"))
    pairs = F.flatten(
        F.transform(
            "vals",
            lambda x, i: F.transform(
                F.slice("vals", i + 2, F.greatest(F.size("vals") - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias(first), y.alias(second)),
            ),
        )
    )
    return sets.select(*PLAYER_KEY, F.explode(pairs).alias("pair")).select(
        *PLAYER_KEY, F.col(f"pair.{first}").alias(first), F.col(f"pair.{second}").alias(second)
    )


def trait_pair_cooccurrence(traits: DataFrame, participants: DataFrame) -> DataFrame:
    pairs = _pairs_per_board(active_traits(traits), "name", "trait_a", "trait_b")
    return with_placement(pairs, participants).groupBy("trait_a", "trait_b").agg(*_placement_stats("boards"))


def character_mean_placement(units: DataFrame, participants: DataFrame) -> DataFrame:
    """Unrounded mean placement of the boards holding each character."""
    return with_placement(units, participants).groupBy("character_id").agg(
        F.avg("placement").alias("character_avg")
    )


def unit_pair_synergy(units: DataFrame, participants: DataFrame) -> DataFrame:
    named = units.filter(F.col("character_id").isNotNull())
    pairs = _pairs_per_board(named, "character_id", "unit_a", "unit_b")
    stats = with_placement(pairs, participants).groupBy("unit_a", "unit_b").agg(
        F.count(F.lit(1)).alias("boards"), F.avg("placement").alias("avg_placement")
    )
    means = character_mean_placement(units, participants)
    a = means.select(F.col("character_id").alias("unit_a"), F.col("character_avg").alias("avg_a"))
    b = means.select(F.col("character_id").alias("unit_b"), F.col("character_avg").alias("avg_b"))
    joined = stats.join(a, "unit_a", "left").join(b, "unit_b", "left")
    return joined.select(
        "unit_a", "unit_b", "boards", "avg_placement",
        (F.col("avg_placement") - (F.col("avg_a") + F.col("avg_b")) / 2).alias("lift"),
    )


def unit_item_lift(unit_items: DataFrame, units: DataFrame, participants: DataFrame) -> DataFrame:
    held = unit_items.filter(F.col("character_id").isNotNull() & F.col("item_name").isNotNull())
    stats = with_placement(held, participants).groupBy("character_id", "item_name").agg(
        F.count(F.lit(1)).alias("boards"), F.avg("placement").alias("avg_placement")
    )
    means = character_mean_placement(units.filter(F.col("character_id").isNotNull()), participants)
    return stats.join(means, "character_id", "left").select(
        "character_id", "item_name", "boards", "avg_placement",
        (F.col("avg_placement") - F.col("character_avg")).alias("lift"),
    )


def daily_trait_trend(traits: DataFrame, participants: DataFrame, matches: DataFrame) -> DataFrame:
    days = matches.filter(F.col("game_datetime").isNotNull()).select(
        "gameId", utc_day_of_millis(F.col("game_datetime")).alias("day")
    )
    # Days meet the players first: a board has one player and many traits.
    players = participants.select(*PLAYER_KEY, "placement").join(days, "gameId", "inner")
    rows = traits.filter(F.col("name").isNotNull()).join(players, PLAYER_KEY, "inner")
    return rows.groupBy("day", F.col("name").alias("trait_name")).agg(
        F.count(F.lit(1)).alias("games"), count_where(_top4()).alias("top4_count")
    ).withColumn("top4_rate", F.col("top4_count") / F.col("games"))


def patch_of_version(version: Column) -> Column:
    """Text between the first ``<Releases/`` and the next ``>``; null if absent."""
    marker = "<Releases/"
    start = F.instr(version, marker)
    rest = F.substr(version, start + F.lit(len(marker)))
    return F.when((start > 0) & (F.instr(rest, ">") > 0), F.substring_index(rest, ">", 1))


def patch_unit_performance(units: DataFrame, participants: DataFrame, versions: DataFrame) -> DataFrame:
    patches = versions.select("gameId", patch_of_version(F.col("game_version")).alias("patch"))
    players = participants.select(*PLAYER_KEY, "placement").join(patches, "gameId", "inner")
    rows = units.join(players, PLAYER_KEY, "inner")
    return rows.groupBy("patch", "character_id").agg(
        F.count(F.lit(1)).alias("boards"), F.avg("placement").alias("avg_placement")
    )


def queue_game_length(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("gameId").isNotNull()).groupBy("queueId").agg(
        F.count(F.lit(1)).alias("games"),
        (F.avg("game_length") / 60).alias("mean_minutes"),
        (F.min("game_length") / 60).alias("min_minutes"),
        (F.max("game_length") / 60).alias("max_minutes"),
    )


def placement_economy(participants: DataFrame) -> DataFrame:
    return participants.groupBy("placement").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("total_damage_to_players").alias("avg_damage"),
        F.avg("gold_left").alias("avg_gold_left"),
        F.avg("players_eliminated").alias("avg_players_eliminated"),
        F.avg("last_round").alias("avg_last_round"),
    )


def player_trait_preference(traits: DataFrame, participants: DataFrame) -> DataFrame:
    """Each player's most activated trait (ties: smallest name) and placement with it.

    Counting happens per (player, trait) first, so the per-player choice
    ranks at most one row per trait, however many games the player has.
    """
    active = active_traits(traits).filter(F.col("puuid").isNotNull())
    placed = active.join(participants.select(*PLAYER_KEY, "placement"), PLAYER_KEY, "left")
    per_trait = placed.groupBy("puuid", "name").agg(
        F.count(F.lit(1)).alias("uses"), F.avg("placement").alias("avg_placement")
    )
    choice = Window.partitionBy("puuid").orderBy(F.desc("uses"), F.asc("name"))
    return (
        per_trait.withColumn("__r", F.row_number().over(choice))
        .filter("__r = 1")
        .select("puuid", F.col("name").alias("favourite_trait"), "uses", "avg_placement")
    )
