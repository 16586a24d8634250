"""Jobs read only the nested fields of match documents that they use."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from boardlake.operators import silver as silver_operators
from boardlake.operators.silver import players_with_boards, silver_tables
from boardlake.plans import analytics, bronze, collection, gold, models, refresh, silver
from boardlake.sources.tables import bronze_matches


@pytest.mark.parametrize("job, used", [
    (silver.silver_unit_items, {"gameId", "participants", "puuid", "units", "character_id", "itemNames"}),
    (gold.item_performance, {"gameId", "participants", "puuid", "units", "character_id", "itemNames", "placement"}),
    (gold.trait_top4_rate, {"gameId", "participants", "puuid", "traits", "name", "num_units", "style", "tier_current", "tier_total", "placement"}),
    (analytics.player_sessions, {"gameId", "participants", "puuid", "placement", "gameCreation", "game_datetime"}),
    (analytics.stale_histories, {"gameId", "participants", "puuid", "placement", "game_datetime"}),
    (collection.tft_match_collection, {"gameId", "match_id"}),
    (bronze.participants_merge_by_run, {"gameId", "participants", "puuid"}),
])
def test_scans_read_only_used_fields(spark, sf001, job, used):
    def names(data_type):
        for f in getattr(data_type, "fields", ()):
            yield f.name
            yield from names(getattr(f.dataType, "elementType", f.dataType))

    spark.conf.set("spark.sql.maxMetadataStringLength", "20000")
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [s for s in re.findall(r"ReadSchema: (struct<.*>)", plan) if "info:struct" in s]
    read = {n for s in schemas for top in spark.createDataFrame([], f"row {s}").schema["row"].dataType.fields
            if top.name in ("info", "metadata") for n in names(top.dataType)}
    assert schemas and read <= used


@pytest.mark.parametrize("job, array", [(silver.silver_units, "units"), (silver.silver_unit_items, "units"), (silver.silver_traits, "traits")])
def test_boards_are_shuffled_whole(spark, sf001, job, array):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    # The plan is written from the last step to the first.
    assert plan.index(f"posexplode({array}#") < plan.index("Exchange")


def test_tables_of_players_share_one_shuffle(spark, sf001):
    matches = bronze_matches(spark, sf001)
    tables = silver_tables(matches, players_with_boards(matches))
    for name in ("tft_participants", "tft_units", "tft_unit_items", "tft_traits"):
        plan = tables[name]._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == plan.count("REPARTITION_BY_COL") == 1


@pytest.mark.parametrize("job", [
    silver.silver_units, silver.silver_unit_items, silver.silver_traits, gold.trait_popularity, gold.trait_win_rate, gold.trait_size_placement,
    gold.item_performance, analytics.trait_tier_performance, analytics.trait_pair_cooccurrence, analytics.player_trait_preference,
    analytics.unit_star_performance, analytics.item_build_performance, analytics.approx_unit_reach, analytics.daily_trait_trend,
])
def test_partitions_of_boards_grow_with_documents(spark, sf001, job, monkeypatch):
    documents = bronze_matches(spark, sf001).count()
    monkeypatch.setattr(silver_operators, "DOCUMENTS_PER_PARTITION", 1)
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(gameId#\w+, puuid#\w+, (\d+)\)", plan)
    assert dealt and set(dealt) == {str(documents)}


@pytest.mark.parametrize("job", [
    silver.silver_units, silver.silver_unit_items, gold.trait_popularity, gold.trait_size_placement, gold.trait_win_rate, gold.item_performance,
    analytics.trait_pair_cooccurrence, analytics.trait_tier_performance, analytics.unit_star_performance, analytics.item_build_performance,
    analytics.approx_unit_reach,
])
def test_spark_merges_no_partitions_of_many_boards(spark, sf001, monkeypatch, job):
    documents = bronze_matches(spark, sf001).count()
    monkeypatch.setattr(silver_operators, "DOCUMENTS_PER_PARTITION", 1)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2 * documents)
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    # Only a number that a job names itself is safe from merging.
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


@pytest.mark.parametrize("job", [
    silver.silver_units, silver.silver_unit_items, gold.trait_popularity, gold.trait_size_placement, gold.trait_win_rate, gold.item_performance,
    analytics.trait_tier_performance, analytics.unit_star_performance, analytics.item_build_performance, analytics.approx_unit_reach,
])
def test_boards_of_large_lakes_are_not_sorted_by_partition(spark, sf01, monkeypatch, job):
    monkeypatch.setattr(silver_operators, "DOCUMENTS_PER_PARTITION", 1)
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(gameId#\w+, puuid#\w+, (\d+)\)", plan)
    # With more partitions than this, Spark keeps a task's boards in memory to sort them.
    assert dealt and set(dealt) == {spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")}


def test_tables_are_built_without_keeping_all_boards(spark, sf001, monkeypatch, scratch):
    def refuse(self, *args):
        raise AssertionError("kept")

    monkeypatch.setattr(DataFrame, "persist", refuse)
    assert models._boards(spark, sf001).count() > 0
    assert refresh.refresh_silver(spark, bronze_matches(spark, sf001), f"{scratch}/silver-unkept", "test_unkept").count() == 5


def test_report_holds_two_tables_at_most(spark, sf001, monkeypatch):
    held, most = set(), []
    write, unpersist = DataFrameWriter.parquet, DataFrame.unpersist

    def written(self, path, *args, **options):
        if "/silver/" in path:
            held.add(path.rsplit("/", 1)[-1])
            most.append(len(held))
        return write(self, path, *args, **options)

    def released(self, *args):
        held.discard({"endOfGameResult": "tft_matches", "rarity": "tft_units", "item_name": "tft_unit_items", "style": "tft_traits"}.get(
            next((c for c in self.columns if c in ("endOfGameResult", "rarity", "item_name", "style")), ""), "tft_participants"))
        return unpersist(self, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    monkeypatch.setattr(DataFrame, "unpersist", released)
    assert refresh.gold_report(spark, sf001).count() == 10
    assert max(most) == 2 and len(most) == 5 and not held


def test_learning_reads_saved_boards(spark, sf001):
    boards = models._boards(spark, sf001)
    assert "Exchange" not in boards._jdf.queryExecution().executedPlan().toString()
    assert boards.count() == silver.silver_participants(spark, sf001).count()
