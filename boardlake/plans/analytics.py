"""Statistics over the silver tables, each built from the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlake.operators import adjusted, analytics, approximate, core_sets, meetings, players, ratings
from boardlake.plans import silver
from boardlake.session import shared_dir
from boardlake.sources.tables import MATCH_HISTORIES, read_table


class _Silver:
    """Lazily derived silver frames over one bronze table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.source = spark, tables_dir

    @property
    def matches(self) -> DataFrame:
        return silver.silver_matches(*self.source)

    @property
    def participants(self) -> DataFrame:
        return silver.silver_participants(*self.source)

    def players(self, *fields: str) -> DataFrame:
        """Participants with only some of their fields."""
        return silver.silver_participants(*self.source, fields)

    @property
    def units(self) -> DataFrame:
        return silver.silver_units(*self.source)

    @property
    def unit_items(self) -> DataFrame:
        return silver.silver_unit_items(*self.source)

    @property
    def traits(self) -> DataFrame:
        return silver.silver_traits(*self.source)

    @property
    def versions(self) -> DataFrame:
        return silver.silver_match_versions(*self.source)


def player_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.player_profile(s.participants, s.matches)


def top_players_by_top4_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.top_players_by_top4_rate(analytics.player_profile(s.participants, s.matches))


def trait_tier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.trait_tier_performance(s.traits, s.players("placement"))


def unit_star_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.unit_star_performance(s.units, s.players("placement"))


def item_build_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.item_build_performance(s.unit_items, s.players("placement"))


def comp_signature_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.comp_signature_performance(s.traits, s.players("placement"))


def trait_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.trait_pair_cooccurrence(s.traits, s.players("placement"))


def unit_pair_synergy(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.unit_pair_synergy(s.units, s.players("placement"))


def unit_item_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.unit_item_lift(s.unit_items, s.units, s.players("placement"))


def daily_trait_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.daily_trait_trend(s.traits, s.players("placement"), s.matches)


def patch_unit_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.patch_unit_performance(s.units, s.players("placement"), s.versions)


def queue_game_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.queue_game_length(_Silver(spark, tables_dir).matches)


def placement_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.placement_economy(_Silver(spark, tables_dir).participants)


def player_trait_preference(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return analytics.player_trait_preference(s.traits, s.players("placement"))


def approx_daily_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return approximate.approx_daily_players(s.players("placement"), s.matches)


def approx_elimination_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_elimination_quantiles(_Silver(spark, tables_dir).participants)


def approx_unit_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_unit_reach(_Silver(spark, tables_dir).units)


def daily_player_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return players.daily_player_activity(s.players("placement"), s.matches)


def stale_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    histories = read_table(spark, tables_dir, MATCH_HISTORIES)
    return players.stale_histories(histories, s.players("placement"), s.matches)


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return players.player_sessions(s.players("placement"), s.matches)


def player_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return players.player_name_versions(s.players("riotIdGameName"), s.matches)


def unit_core_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return core_sets.unit_core_sets(s.units, s.players("placement"))


def placement_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.placement_strength_ratings(_Silver(spark, tables_dir).players("placement"))


def player_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    return meetings.head_to_head(s.players("placement"), s.matches)


def board_adjusted_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _Silver(spark, tables_dir)
    shared_dir(spark)
    return adjusted.adjusted_placement(adjusted.boards_with_pieces(s.players("placement"), s.units, s.unit_items).checkpoint())
