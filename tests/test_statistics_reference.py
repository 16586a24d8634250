"""Statistics, bronze checks, leaderboards and collection against reference SQL."""

import pytest

from boardlake.plans import analytics, bronze, collection, ladder
from boardlake.plans.reference_sql import reference_sql

from tests.comparison import assert_same_rows

CASES = [
    (analytics.player_profile, "analytics_player_profile"),
    (analytics.trait_tier_performance, "analytics_trait_tier_performance"),
    (analytics.unit_star_performance, "analytics_unit_star_performance"),
    (analytics.item_build_performance, "analytics_item_build_performance"),
    (analytics.trait_pair_cooccurrence, "analytics_trait_pair_cooccurrence"),
    (analytics.queue_game_length, "analytics_queue_game_length"),
    (analytics.placement_economy, "analytics_placement_economy"),
    (analytics.daily_player_activity, "analytics_daily_player_activity"),
    (bronze.bronze_reload_report, "bronze_reload_report"),
    (bronze.bronze_corrupt_files, "bronze_corrupt_files"),
    (ladder.leaderboard_entries, "ladder_leaderboard_entries"),
    (ladder.leaderboard_presence, "ladder_leaderboard_presence"),
    (collection.api_response_summary, "collection_api_response_summary"),
    (collection.history_lookup_pending, "collection_history_lookup_pending"),
    (collection.tft_match_collection, "collection_tft_match_collection"),
    (bronze.bronze_compaction, "bronze_compaction"),
    (bronze.match_id_consistency, "bronze_match_id_consistency"),
]


@pytest.mark.parametrize("job,stem", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, job, stem, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), tables_dir, reference_sql(stem))
