"""Silver and gold queries against independent reference SQL."""

import pytest

from boardlake.plans import gold, silver
from boardlake.plans.reference_sql import reference_sql

from tests.comparison import assert_same_rows

CASES = [
    (silver.participants_exploded, "silver_participants_exploded"),
    (silver.silver_matches, "silver_matches"),
    (silver.silver_participants, "silver_participants"),
    (silver.silver_units, "silver_units"),
    (silver.silver_unit_items, "silver_unit_items"),
    (silver.silver_traits, "silver_traits"),
    (gold.trait_popularity, "gold_trait_popularity"),
    (gold.unit_popularity, "gold_unit_popularity"),
    (gold.unit_item_popularity, "gold_unit_item_popularity"),
    (gold.avg_game_length, "gold_avg_game_length"),
    (gold.trait_top4_rate, "gold_trait_top4_rate"),
    (gold.trait_win_rate, "gold_trait_win_rate"),
    (gold.unit_performance, "gold_unit_performance"),
    (gold.item_performance, "gold_item_performance"),
    (gold.elimination_by_level, "gold_elimination_by_level"),
]


@pytest.mark.parametrize("job,stem", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, job, stem, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), tables_dir, reference_sql(stem))
