"""Streaming jobs against their batch definitions; model quality; sinks; fetcher."""

import glob
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from boardlake.operators import collection, gold, silver
from boardlake.operators.dedupe import keep_first, latest_load_order
from boardlake.functions.time import utc_hour_of_millis
from boardlake.plans import models, refresh
from boardlake.sinks.tables import swap_table_files
from boardlake.sources.fetch import AuthorisationError, fetch_responses
from boardlake.sources.tables import read_table
from boardlake.streaming import jobs


def _land(spark, df, order_col, landing, chunks=4):
    """Write ``df`` as time-ordered files so a file stream sees them as arrivals."""
    ranked = df.withColumn("__c", F.ntile(chunks).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    os.makedirs(landing, exist_ok=True)
    for i in range(1, chunks + 1):
        staging = f"{landing}-staging-{i}"
        ranked.filter(F.col("__c") == i).drop("__c").write.parquet(staging)
        for n, path in enumerate(sorted(glob.glob(f"{staging}/*.parquet"))):
            target = f"{landing}/c{i:03d}-{n:03d}.parquet"
            shutil.move(path, target)
            os.utime(target, (1_000_000 + i, 1_000_000 + i))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def landed_bronze(spark, sf001, scratch):
    landing = f"{scratch}/bronze-landing"
    source = read_table(spark, sf001, "match_details")
    _land(spark, source, "ingestion_timestamp", landing)
    return source, landing


def test_stream_participants_equal_batch(spark, landed_bronze, scratch):
    source, landing = landed_bronze
    got = jobs.run_silver_participants(spark, landing, source.schema, f"{scratch}/sp-out", f"{scratch}/sp-ck", files_per_batch=1)
    assert _rows(got) == _rows(silver.silver_participants(source))
    again = jobs.run_silver_participants(spark, landing, source.schema, f"{scratch}/sp-out", f"{scratch}/sp-ck", files_per_batch=1)
    assert _rows(again) == _rows(got)


def test_stream_trait_top4_equals_batch(spark, landed_bronze, scratch):
    source, landing = landed_bronze
    got = jobs.run_trait_top4(spark, landing, source.schema, f"{scratch}/tt-out", f"{scratch}/tt-ck", files_per_batch=1)
    want = gold.trait_top4_rate(silver.silver_traits(source), silver.silver_participants(source))
    assert _rows(got) == _rows(want)


def test_stream_trait_changes_are_summed_by_batch(spark, scratch):
    # Made-up games: game 1 is loaded again with another winner and one more trait, then in an older copy.
    board = lambda puuid, placement, *names: (puuid, placement, [(n,) for n in names])
    loads = [(1, 5, [board("p", 1, "A", "B", None), board("q", 8, "A")]), (2, 5, [board("p", 2, "A"), board(None, 1, "A")]),
             (1, 6, [board("p", 7, "A", "C"), board("q", 1, "A")]), (1, 4, [board("p", 1, "A")])]
    schema = "info struct<gameId: long, participants: array<struct<puuid: string, placement: long, traits: array<struct<name: string>>>>>, at long"
    source = spark.createDataFrame([((game, players), at) for game, at, players in loads], schema).select(
        "info", F.timestamp_seconds("at").alias("ingestion_timestamp"), F.lit("f").alias("source_file"))
    landing, out = f"{scratch}/made-up-landing", f"{scratch}/made-up-out"
    run = lambda: jobs.run_trait_top4(spark, landing, source.schema, out, f"{scratch}/made-up-checkpoint")
    changes = lambda: {(r.batch_id, r.trait_name): (r.games, r.top4) for r in spark.read.parquet(f"{out}/deltas").collect()}
    source.filter("unix_seconds(ingestion_timestamp) = 5").coalesce(1).write.parquet(landing)
    assert _rows(run()) == [("A", 3, 2, 0.6667), ("B", 1, 1, 1.0), (None, 1, 1, 1.0)]
    source.filter("unix_seconds(ingestion_timestamp) = 6").coalesce(1).write.mode("append").parquet(landing)
    assert _rows(run()) == [("A", 3, 2, 0.6667), ("B", 1, 0, 0.0), ("C", 1, 0, 0.0), (None, 1, 0, 0.0)]
    source.filter("unix_seconds(ingestion_timestamp) = 4").coalesce(1).write.mode("append").parquet(landing)
    run()
    assert changes() == {(0, "A"): (3, 2), (0, "B"): (1, 1), (0, None): (1, 1), (1, "B"): (0, -1), (1, "C"): (1, 0), (1, None): (0, -1)}
    assert spark.read.parquet(f"{out}/deltas").count() == 6


def test_stream_hourly_games_counts_each_game_once(spark, landed_bronze, scratch):
    source, landing = landed_bronze
    got = jobs.run_hourly_games(spark, landing, source.schema, f"{scratch}/hg-out", f"{scratch}/hg-ck", files_per_batch=1)
    copies = source.filter("info.gameId is not null and info.game_datetime is not null").select(
        F.col("info.gameId").alias("gameId"), "ingestion_timestamp", "source_file",
        utc_hour_of_millis(F.col("info.game_datetime")).alias("hour"),
        F.coalesce(F.size("info.participants"), F.lit(0)).alias("n"))
    want = keep_first(copies, ["gameId"], latest_load_order()).groupBy("hour").agg(
        F.count(F.lit(1)).alias("games"), F.sum("n").cast("bigint").alias("players"))
    assert _rows(got) == _rows(want)


def test_stream_bronze_ingest_loads_each_document_once(spark, sf001, scratch):
    responses = read_table(spark, sf001, "match_responses")
    landing = f"{scratch}/responses-landing"
    _land(spark, responses, "requested_at", landing)
    held = read_table(spark, sf001, "match_details")
    got = jobs.run_bronze_ingest(spark, landing, responses.schema, held, f"{scratch}/bi-out", f"{scratch}/bi-ck", files_per_batch=1)
    want = collection.match_load_summary(collection.new_match_documents(responses, held))
    assert _rows(got) == _rows(want)
    assert got.groupBy("match_id").count().filter("count > 1").count() == 0


def test_stream_pending_ids_come_once(spark, scratch):
    # Made-up histories: file f1 was stored twice, and m1 is held already.
    histories = [("f1", 5, ["m1", "m2", "m2"]), ("f1", 4, ["m2"]), ("f2", 6, ["m2", "m3", None]), ("f3", 7, None), ("f4", 8, ["m3", "m4"])]
    schema = "source_file string, fetched_at long, match_ids array<string>"
    source = spark.createDataFrame(histories, schema).withColumn("fetched_at", F.timestamp_seconds("fetched_at"))
    held = spark.createDataFrame([((1,), ("m1",)), (None, ("m2",))], "info struct<gameId: long>, metadata struct<match_id: string>")
    landing, out = f"{scratch}/histories-landing", f"{scratch}/pending-out"
    args = (spark, landing, source.schema, held, out, f"{scratch}/pending-checkpoint", 1)
    _land(spark, source.filter("source_file <> 'f4'"), "fetched_at", landing)
    result = lambda df: _rows(df.select("match_id", F.unix_seconds("first_listed_at"), "listed_by"))
    assert result(jobs.run_pending_match_ids(*args)) == [("m2", 4, 2), ("m3", 6, 1)]
    source.filter("source_file = 'f4'").write.mode("append").parquet(landing)
    assert result(jobs.run_pending_match_ids(*args)) == [("m2", 4, 2), ("m3", 6, 2), ("m4", 8, 1)]
    assert _rows(spark.read.parquet(f"{out}/new_ids").select("match_id")) == [("m2",), ("m3",), ("m4",)]


def test_top4_model_meets_quality_bar(spark, data_root, scratch):
    scored, quality = models.train_and_score_top4(spark, f"{data_root}/sf0.01", f"{scratch}/model")
    assert quality["auc"] >= 0.75
    assert abs(quality["mean_p_top4"] - quality["label_share"]) <= 0.05
    assert scored.filter((F.col("p_top4") < 0) | (F.col("p_top4") > 1)).count() == 0
    assert os.path.isdir(f"{scratch}/model/model")


def test_silver_refresh_is_repeatable(spark, sf001, scratch):
    bronze = read_table(spark, sf001, "match_details")
    first = _rows(refresh.refresh_silver(spark, bronze, f"{scratch}/silver-a", "test_silver"))
    second = _rows(refresh.refresh_silver(spark, bronze, f"{scratch}/silver-a", "test_silver"))
    assert first == second and len(first) == 5
    keys = {"tft_participants": ["gameId", "puuid"], "tft_traits": ["gameId", "puuid", "name"]}
    for table, key in keys.items():
        t = spark.table(f"test_silver.{table}")
        assert t.count() == t.select(*key).distinct().count()


def test_table_swap_keeps_old_files(spark, scratch):
    first = spark.createDataFrame([(1,)], "x int")
    a = swap_table_files(spark, first, "test_swap", "t", f"{scratch}/swap")
    b = swap_table_files(spark, spark.createDataFrame([(2,), (3,)], "x int"), "test_swap", "t", f"{scratch}/swap")
    assert a != b and os.path.isdir(a)
    assert sorted(r.x for r in spark.table("test_swap.t").collect()) == [2, 3]


def test_fetch_waits_on_rate_limits_and_keeps_failures(spark):
    # Made-up API: key k1 is rate limited once, k2 is missing, k3 succeeds.
    def transport(url, headers, timeout):
        key = url.rsplit("/", 1)[-1]
        state = calls.setdefault(key, 0)
        calls[key] = state + 1
        if key == "k1" and state == 0:
            return 429, {"Retry-After": "3"}, "{}"
        if key == "k2":
            return 404, {}, '{"status": 404}'
        return 200, {}, '[{"id": 1}]'

    calls = {}
    requests = spark.createDataFrame(
        [("tft_league", k, f"https://api.example/x/{k}") for k in ("k1", "k2", "k3")], "route string, key string, url string")
    waits = []
    got = {r.key: r for r in fetch_responses(requests, "made-up-token", transport, rate_per_second=0,
                                             sleep=waits.append).collect()}
    assert got["k1"].status == 200 and got["k1"].attempts == 2 and got["k1"].waited_seconds == 3.0
    assert got["k2"].status == 404
    assert got["k3"].status == 200

    def refusing(url, headers, timeout):
        return 403, {}, ""

    with pytest.raises(Exception) as error:
        fetch_responses(requests, "made-up-token", refusing, rate_per_second=0, sleep=lambda s: None).collect()
    assert "403" in str(error.value)
    with pytest.raises(AuthorisationError):
        fetch_responses(requests, "", transport)
