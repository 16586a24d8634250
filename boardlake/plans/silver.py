"""Silver tables computed straight from the bronze match table.

Each job declares the nested fields that its table needs, so no scan
reads more of a match document than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boardlake.operators import silver
from boardlake.sources.tables import bronze_matches

LINEAGE = "ingestion_timestamp timestamp, source_file string"
PARTICIPANT_TYPES = {"riotIdGameName": "string", "time_eliminated": "double"}


def _match_fields(fields: str) -> str:
    return f"info struct<gameId bigint, {fields}>, {LINEAGE}"


def _participant_fields(fields: str) -> str:
    return _match_fields(f"participants array<struct<puuid string, {fields}>>")


def participants_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = _participant_fields("placement bigint, level bigint")
    return silver.participants_exploded(bronze_matches(spark, tables_dir, fields))


def silver_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = _match_fields("gameCreation bigint, game_datetime bigint, queueId bigint, endOfGameResult string, game_length double")
    return silver.silver_matches(bronze_matches(spark, tables_dir, fields))


def silver_match_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_match_versions(bronze_matches(spark, tables_dir, _match_fields("game_version string")))


def silver_participants(spark: SparkSession, tables_dir: str, fields: Sequence[str] = silver.PARTICIPANT_FIELDS) -> DataFrame:
    types = ", ".join(f"{f} {PARTICIPANT_TYPES.get(f, 'bigint')}" for f in fields)
    return silver.silver_participants(bronze_matches(spark, tables_dir, _participant_fields(types)), fields)


def silver_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = _participant_fields("units array<struct<character_id string, tier bigint, rarity bigint>>")
    return silver.silver_units(bronze_matches(spark, tables_dir, fields))


def silver_unit_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = _participant_fields("units array<struct<character_id string, itemNames array<string>>>")
    return silver.silver_unit_items(bronze_matches(spark, tables_dir, fields))


def silver_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    trait = "name string, num_units bigint, style bigint, tier_current bigint, tier_total bigint"
    return silver.silver_traits(bronze_matches(spark, tables_dir, _participant_fields(f"traits array<struct<{trait}>>")))
