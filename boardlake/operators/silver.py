"""Bronze match documents flattened into the five silver tables.

Every table is rebuilt from all bronze rows: participants, their units,
unit items and traits are exploded from the nested ``info`` struct and
deduplicated on the table key with a fixed survivor (latest load, then
greatest source file, then earliest array position). Nothing is
filtered: aborted games, every queue and inactive traits all stay.

Explodes zip only the fields a table needs (``arrays_zip`` of
``info.participants.<field>``), so the Parquet scan reads those nested
columns and not whole participant structs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from boardlake.operators.dedupe import keep_first, latest_load_order

LINEAGE = ["ingestion_timestamp", "source_file"]

PARTICIPANT_FIELDS = [
    "placement", "level", "gold_left", "last_round", "players_eliminated",
    "riotIdGameName", "time_eliminated", "total_damage_to_players",
]

#: Match documents whose boards share a partition. Taken apart, boards are many times larger than when they are shuffled,
#: so partitions follow the number of documents: a task sorts no more rows in a large lake than in a small one.
DOCUMENTS_PER_PARTITION = 4000

#: Up to this many partitions, Spark writes each shuffled row straight to its partition's file. With more, a task holds the boards
#: of all documents that it reads in memory to sort them by partition, and that may be a whole file.
PARTITIONS_WRITTEN_DIRECTLY = 200


def explode_participants(bronze: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per participant element of every bronze row.

    Output: ``gameId``, ``position`` (0-based index in the list), the
    requested participant ``fields`` and the bronze row's lineage. A null
    or empty list, or null ``info``, gives no row; repeated bronze rows
    each give their own rows.
    """
    zipped = F.arrays_zip(*[F.col(f"info.participants.{f}").alias(f) for f in fields])
    return (
        bronze.select(
            F.col("info.gameId").alias("gameId"),
            F.posexplode(zipped).alias("position", "p"),
            *LINEAGE,
        )
        .select("gameId", "position", *[F.col(f"p.{f}").alias(f) for f in fields], *LINEAGE)
    )


def participants_exploded(bronze: DataFrame) -> DataFrame:
    """The undeduplicated participant rows that every silver table starts from."""
    return explode_participants(bronze, ["puuid", "placement", "level"]).select(
        F.col("gameId").alias("game_id"), "position", "puuid", "placement", "level", *LINEAGE
    )


def silver_matches(bronze: DataFrame) -> DataFrame:
    """tft_matches: one row per ``gameId`` (null ids, corrupt rows included, form one row)."""
    rows = bronze.select(
        F.col("info.gameId").alias("gameId"),
        F.col("info.gameCreation").alias("gameCreation"),
        F.col("info.game_datetime").alias("game_datetime"),
        F.col("info.queueId").alias("queueId"),
        F.col("info.endOfGameResult").alias("endOfGameResult"),
        F.col("info.game_length").alias("game_length"),
        *LINEAGE,
    )
    return keep_first(rows, ["gameId"], latest_load_order())


def silver_match_versions(bronze: DataFrame) -> DataFrame:
    """``gameId`` and the surviving copy's ``game_version`` (same survivor as tft_matches)."""
    rows = bronze.select(
        F.col("info.gameId").alias("gameId"), F.col("info.game_version").alias("game_version"), *LINEAGE
    )
    return keep_first(rows, ["gameId"], latest_load_order()).select("gameId", "game_version")


def silver_participants(bronze: DataFrame, fields: Sequence[str] = PARTICIPANT_FIELDS) -> DataFrame:
    """tft_participants, or only some of its ``fields``: one row per (gameId, puuid); a null puuid is one row per game."""
    return _participants(players_with_boards(bronze, fields), fields)


def _participants(players: DataFrame, fields: Sequence[str] = PARTICIPANT_FIELDS) -> DataFrame:
    survivors = keep_first(players, ["gameId", "puuid"], latest_load_order(F.col("position")))
    return survivors.select("gameId", "puuid", *fields, *LINEAGE)


def players_with_boards(bronze: DataFrame, fields: Sequence[str] = (*PARTICIPANT_FIELDS, "units", "traits")) -> DataFrame:
    """Exploded participants, each in the partition of their (gameId, puuid).

    Boards are shuffled whole, by their player and game, and only then taken
    apart: the long ids and the lineage travel once for each board, and
    neither deduplication nor a join by player needs another shuffle. The
    documents are counted first: as soon as there are more partitions of them
    than cores, their number is fixed. Spark would merge others by their size
    as shuffled, which says little of the boards taken apart. In very large
    lakes partitions grow instead of becoming too many to be written directly.
    """
    players = explode_participants(bronze, ["puuid", *fields])
    needed = math.ceil(bronze.count() / DOCUMENTS_PER_PARTITION)
    spark = bronze.sparkSession
    if needed <= min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism):
        return players.repartition("gameId", "puuid")
    return players.repartition(min(needed, PARTITIONS_WRITTEN_DIRECTLY), "gameId", "puuid")


def _board_elements(players: DataFrame, array_field: str, fields: Sequence[str]) -> DataFrame:
    """One row per element of each participant's ``array_field`` list, with these ``fields``; no others are shuffled."""
    elements = F.arrays_zip(*[F.col(f"{array_field}.{f}").alias(f) for f in fields])
    return players.select("gameId", "puuid", "position", elements.alias(array_field), *LINEAGE).select(
        "gameId", "puuid", F.col("position").alias("player_position"),
        F.posexplode(array_field).alias("element_position", "e"), *LINEAGE,
    )


def silver_units(bronze: DataFrame) -> DataFrame:
    """tft_units: one row per distinct character on each board; copies count once."""
    return _units(players_with_boards(bronze, ["units"]))


def _units(players: DataFrame) -> DataFrame:
    units = _board_elements(players, "units", ["character_id", "tier", "rarity"]).select(
        "gameId", "puuid", "player_position", "element_position",
        F.col("e.character_id").alias("character_id"),
        F.col("e.tier").alias("tier"),
        F.col("e.rarity").alias("rarity"),
        *LINEAGE,
    )
    order = latest_load_order(F.col("player_position"), F.col("element_position"))
    survivors = keep_first(units, ["gameId", "puuid", "character_id"], order)
    return survivors.select("gameId", "puuid", "character_id", "tier", "rarity", *LINEAGE)


def silver_unit_items(bronze: DataFrame) -> DataFrame:
    """tft_unit_items: one row per distinct item per character per board.

    Items are pooled over every copy of a character before deduplication,
    so the items of a dropped second copy still count.
    """
    return _unit_items(players_with_boards(bronze, ["units"]))


def _unit_items(players: DataFrame) -> DataFrame:
    items = _board_elements(players, "units", ["character_id", "itemNames"]).select(
        "gameId", "puuid",
        F.col("e.character_id").alias("character_id"),
        F.explode("e.itemNames").alias("item_name"),
        *LINEAGE,
    )
    survivors = keep_first(items, ["gameId", "puuid", "character_id", "item_name"], latest_load_order())
    return survivors.select("gameId", "puuid", "character_id", "item_name", *LINEAGE)


def silver_traits(bronze: DataFrame) -> DataFrame:
    """tft_traits: one row per listed trait per board, active or not."""
    return _traits(players_with_boards(bronze, ["traits"]))


def _traits(players: DataFrame) -> DataFrame:
    traits = _board_elements(players, "traits", ["name", "num_units", "style", "tier_current", "tier_total"]).select(
        "gameId", "puuid", "player_position", "element_position",
        F.col("e.name").alias("name"),
        F.col("e.num_units").alias("num_units"),
        F.col("e.style").alias("style"),
        F.col("e.tier_current").alias("tier_current"),
        F.col("e.tier_total").alias("tier_total"),
        *LINEAGE,
    )
    order = latest_load_order(F.col("player_position"), F.col("element_position"))
    survivors = keep_first(traits, ["gameId", "puuid", "name"], order)
    return survivors.select(
        "gameId", "puuid", "name", "num_units", "style", "tier_current", "tier_total", *LINEAGE
    )


def silver_tables(bronze: DataFrame, players: DataFrame) -> dict[str, DataFrame]:
    """The five tables by name; ``players`` are the ``players_with_boards`` of ``bronze``."""
    return {
        "tft_matches": silver_matches(bronze),
        "tft_participants": _participants(players),
        "tft_units": _units(players),
        "tft_unit_items": _unit_items(players),
        "tft_traits": _traits(players),
    }


SILVER_TABLES = {
    "tft_matches": silver_matches,
    "tft_participants": silver_participants,
    "tft_units": silver_units,
    "tft_unit_items": silver_unit_items,
    "tft_traits": silver_traits,
}
