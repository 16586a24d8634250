"""The ten gold aggregates, each computed from bronze through silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlake.operators import gold
from boardlake.plans import silver


def _placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_participants(spark, tables_dir, ["placement"])


def trait_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.trait_popularity(silver.silver_traits(spark, tables_dir))


def unit_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.unit_popularity(silver.silver_units(spark, tables_dir))


def unit_item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.unit_item_popularity(silver.silver_unit_items(spark, tables_dir))


def avg_game_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.avg_game_length(silver.silver_matches(spark, tables_dir))


def trait_size_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.trait_size_placement(silver.silver_traits(spark, tables_dir), _placements(spark, tables_dir))


def trait_top4_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.trait_top4_rate(silver.silver_traits(spark, tables_dir), _placements(spark, tables_dir))


def trait_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.trait_win_rate(silver.silver_traits(spark, tables_dir), _placements(spark, tables_dir))


def unit_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.unit_performance(silver.silver_units(spark, tables_dir), _placements(spark, tables_dir))


def item_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.item_performance(silver.silver_unit_items(spark, tables_dir), _placements(spark, tables_dir))


def elimination_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.elimination_by_level(silver.silver_participants(spark, tables_dir, ["level", "time_eliminated"]))
