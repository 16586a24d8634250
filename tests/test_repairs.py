"""Small worked examples for stored documents, name versions, streams and table writes."""

import datetime

import pytest
from pyspark.sql import functions as F

from boardlake.functions.text import is_json_object, is_non_empty_json
from boardlake.operators import gold, players
from boardlake.operators.graphs import component_labels
from boardlake.plans import refresh
from boardlake.sources.tables import read_table
from boardlake.streaming import changelog, jobs


def test_empty_json_bodies(spark):
    # Made-up response bodies, some deliberately broken.
    empty = ["null", "false", "0", "0.0", "-0", '""', "[]", " [ ]\n", "{ }", "", "  ", None, '{"a": 1', "<html>"]
    usable = ["[null]", '{"a": 1, "a": 2}', "1", "true", '" "', "[[]]", '{"a": null}']
    rows = spark.createDataFrame([(b,) for b in empty + usable], "body string").select(
        "body", is_non_empty_json(F.col("body")).alias("usable"), is_json_object(F.col("body")).alias("object")).collect()
    assert {r.body for r in rows if r.usable} == set(usable)
    assert {r.body for r in rows if r.object} == {'{"a": 1, "a": 2}', '{"a": null}'}


def test_trait_sizes_by_hand(spark):
    traits = spark.createDataFrame([(1, "p", "Mage", 2), (1, "q", "Mage", 2), (2, "p", "Mage", 4), (2, "q", None, 2)], "gameId long, puuid string, name string, num_units long")
    places = spark.createDataFrame([(1, "p", 1), (1, "q", 4), (2, "p", None), (2, "q", 8)], "gameId long, puuid string, placement long")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in gold.trait_size_placement(traits, places).collect()}
    assert rows["Mage", 2] == (2, 2.5) or rows["Mage", 2] == (2.5, 2)


def test_new_names_and_late_games_rebuild_versions(spark):
    def history(games):
        rows = spark.createDataFrame([(g, "p", n) for g, _, n in games], "gameId long, puuid string, riotIdGameName string")
        times = spark.createDataFrame([(g, t, t + 1) for g, t, _ in games], "gameId long, gameCreation long, game_datetime long")
        return players.player_name_versions(rows, times)

    first = [(1, 1000, "Ann"), (3, 3000, "Ann")]
    stored = history(first).unionByName(spark.createDataFrame([("q", "Bo", datetime.datetime(2026, 9, 1), None, 1)], history(first).schema))
    for games in (first + [(4, 4000, "Bea")], first + [(2, 2000, "Bea")], [(0, 500, "Ann"), *first]):
        merged = players.merge_name_history(stored, history(games))
        assert sorted(map(str, merged.filter("puuid = 'p'").collect())) == sorted(map(str, history(games).collect()))
        assert merged.filter("puuid = 'q'").count() == 1


def test_ingest_survives_a_stop_between_its_writes(spark, sf001, scratch, monkeypatch):
    responses, held = read_table(spark, sf001, "match_responses"), read_table(spark, sf001, "match_details")
    landing, out, progress = (f"{scratch}/stop-{x}" for x in ("landing", "out", "progress"))
    responses.repartition(1).write.parquet(landing)
    whole = jobs.run_bronze_ingest(spark, landing, responses.schema, held, f"{scratch}/whole-out", f"{scratch}/whole-progress")
    expected = sorted(map(tuple, whole.collect()))

    def stop(df, log_dir, batch_id):
        if log_dir.endswith("quarantine"):
            raise RuntimeError("stopped")
        changelog.write_batch(df, log_dir, batch_id)

    monkeypatch.setattr(jobs, "write_batch", stop)
    with pytest.raises(Exception, match="stopped"):
        jobs.run_bronze_ingest(spark, landing, responses.schema, held, out, progress)
    monkeypatch.undo()
    again = jobs.run_bronze_ingest(spark, landing, responses.schema, held, out, progress)
    assert sorted(map(tuple, again.collect())) == expected != []


def test_gold_report_leaves_registered_tables(spark, sf001, odd_dir):
    refresh.silver_refresh(spark, sf001)
    before = sorted(map(tuple, spark.table(f"{refresh.SILVER_DATABASE}.tft_matches").collect()), key=str)
    assert refresh.gold_report(spark, odd_dir).count() == 10
    assert sorted(map(tuple, spark.table(f"{refresh.SILVER_DATABASE}.tft_matches").collect()), key=str) == before


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (950, 950), (None, 3)], "a long, b long")
    labels = {r.node: r.component for r in component_labels(links).collect()}
    assert labels == {**{i: 0 for i in range(301)}, 900: 900, 901: 900, 950: 950}
