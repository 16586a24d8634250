"""Statistics and ladder reports against small examples worked out by hand."""

import pytest
from pyspark.sql import functions as F

from boardlake.operators import analytics, gold

#: Made-up boards: player p wins game 1 and comes fourth in game 2.
PLACES = [(1, "p", 1), (1, "q", 5), (2, "p", 4), (2, None, 8)]
TRAITS = [(1, "p", "Mage", 2), (1, "p", "Elf", 1), (1, "q", "Mage", 0), (2, "p", "Mage", 1), (2, "p", None, 1), (3, "r", "Zed", 1), (3, "r", "Ace", 1)]
UNITS = [(1, "p", "A"), (1, "p", "B"), (2, "p", "A"), (1, "q", "B"), (1, "q", None)]
ITEMS = [(1, "p", "A", "Bow"), (2, "p", "A", "Bow"), (1, "q", "B", "Bow"), (1, "q", "B", None)]


@pytest.fixture(scope="module")
def boards(spark):
    key = "gameId long, puuid string"
    return {
        "participants": spark.createDataFrame(PLACES, f"{key}, placement long"),
        "traits": spark.createDataFrame(TRAITS, f"{key}, name string, tier_current long"),
        "units": spark.createDataFrame(UNITS, f"{key}, character_id string"),
        "unit_items": spark.createDataFrame(ITEMS, f"{key}, character_id string, item_name string"),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_signatures_count_boards_without_active_traits(boards):
    assert rows(analytics.comp_signature_performance(boards["traits"], boards["participants"])) == [
        ("", 2, 6.5, 0.0, 0), ("Elf:1,Mage:2", 1, 1.0, 1.0, 1), ("Mage:1", 1, 4.0, 1.0, 0)]


def test_favourite_trait_takes_the_smaller_name_on_a_tie(boards):
    assert rows(analytics.player_trait_preference(boards["traits"], boards["participants"])) == [
        ("p", "Mage", 2, 2.5), ("r", "Ace", 1, None)]


def test_pair_and_item_lift(boards):
    units, places = boards["units"], boards["participants"]
    assert rows(analytics.unit_pair_synergy(units, places)) == [("A", "B", 1, 1.0, -1.75)]
    assert rows(analytics.unit_item_lift(boards["unit_items"], units, places)) == [("A", "Bow", 2, 2.5, 0.0), ("B", "Bow", 1, 5.0, 2.0)]


def test_patches_and_days(spark, boards):
    versions = spark.createDataFrame([(1, "Version 15 (x) <Releases/15.1>"), (2, "Version 15")], "gameId long, game_version string")
    assert rows(analytics.patch_unit_performance(boards["units"], boards["participants"], versions)) == sorted(
        [("15.1", "A", 1, 1.0), ("15.1", "B", 2, 3.0), ("15.1", None, 1, 5.0), (None, "A", 1, 4.0)], key=str)
    matches = spark.createDataFrame([(1, 86_399_999), (2, 86_400_000), (3, None)], "gameId long, game_datetime long")
    trend = analytics.daily_trait_trend(boards["traits"], boards["participants"], matches)
    assert rows(trend.withColumn("day", F.col("day").cast("date").cast("string"))) == [
        ("1970-01-01", "Elf", 1, 1, 1.0), ("1970-01-01", "Mage", 2, 1, 0.5), ("1970-01-02", "Mage", 1, 1, 1.0)]


def test_top_players_break_ties_by_games(spark):
    profile = spark.createDataFrame([("a", 2, 1), ("b", 4, 2), ("c", 1, 1), ("d", 2, 2)], "puuid string, games long, top4 long")
    assert rows(analytics.top_players_by_top4_rate(profile, min_games=2, top=2)) == [(1, "d", 2, 2, 1.0), (2, "b", 4, 2, 0.5)]


def test_means_of_lengths_keep_every_digit(spark):
    mean = lambda *lengths: gold.avg_game_length(spark.createDataFrame([(x,) for x in lengths], "game_length double")).first()[0]
    assert str(mean(60.3)) == "1.01" and str(mean(60.2999999999)) == "1.00"
    assert str(mean(60.3000000001, 60.2999999998)) == "1.00" and str(mean(60.3000000002, 60.2999999998, None)) == "1.01"
    # Lengths of single precision have more than six decimals.
    assert str(mean(2156.4619140625, 1834.5670166015625)) == "33.26"
    assert mean(None) is None and str(mean(0.0)) == "0.00" and str(mean(59999999.4)) == "999999.99"
