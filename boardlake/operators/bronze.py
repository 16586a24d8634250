"""Checks and maintenance of the bronze match table.

Bronze is append-only: every load run re-reads older files, so a game's
document recurs with later load times, and truncated files arrive as
``_corrupt_record`` rows with null ``info``. These operators measure and
repair that without touching the silver rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from boardlake.functions.text import file_key, file_stem_before_first_dot
from boardlake.functions.time import epoch_millis
from boardlake.operators.dedupe import keep_first, latest_load_order
from boardlake.operators.silver import explode_participants

WEEK_MS = 604_800_000
DAY_MS = 86_400_000


def bronze_corrupt_files(bronze: DataFrame) -> DataFrame:
    """Rows whose file did not parse, with the match id taken from the file name."""
    return bronze.filter(F.col("_corrupt_record").isNotNull()).select(
        "source_file", "ingestion_timestamp",
        F.char_length("_corrupt_record").cast("bigint").alias("text_length"),
        file_stem_before_first_dot(F.col("source_file")).alias("match_id"),
    )


def without_corrupt_rows(bronze: DataFrame) -> DataFrame:
    """Bronze without unparsed rows, for a silver build that leaves them out."""
    return bronze.filter(F.col("_corrupt_record").isNull())


def bronze_reload_report(bronze: DataFrame) -> DataFrame:
    rows = bronze.filter(F.col("info.gameId").isNotNull()).select(
        F.col("info.gameId").alias("gameId"), "ingestion_timestamp", "source_file"
    )
    return rows.groupBy("gameId").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingestion_timestamp").alias("first_loaded"),
        F.max("ingestion_timestamp").alias("last_loaded"),
        F.countDistinct("source_file").alias("files"),
    ).filter(F.col("copies") > 1)


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    """Per load run: rows, games loaded for the first time, late ones, reloads."""
    per_run = bronze.groupBy("ingestion_timestamp").agg(F.count(F.lit(1)).alias("rows"))
    games = bronze.filter(F.col("info.gameId").isNotNull()).select(
        F.col("info.gameId").alias("gameId"), F.col("info.game_datetime").alias("game_datetime"),
        "ingestion_timestamp",
    )
    first = games.groupBy("gameId").agg(F.min("ingestion_timestamp").alias("first_load"))
    tagged = games.join(first, "gameId", "inner")
    lag_ms = epoch_millis(F.col("ingestion_timestamp")) - F.col("game_datetime")
    new_games = (
        tagged.filter(F.col("ingestion_timestamp") == F.col("first_load"))
        .groupBy("ingestion_timestamp", "gameId")
        .agg(F.max(lag_ms).alias("lag_ms"))
        .groupBy("ingestion_timestamp")
        .agg(
            F.count(F.lit(1)).alias("new_games"),
            F.count(F.when(F.col("lag_ms") > WEEK_MS, 1)).alias("late_games"),
            (F.max("lag_ms") / F.lit(DAY_MS)).alias("max_lag_days"),
        )
    )
    reloaded = (
        tagged.filter(F.col("ingestion_timestamp") > F.col("first_load"))
        .groupBy("ingestion_timestamp").agg(F.count(F.lit(1)).alias("reloaded"))
    )
    return per_run.join(new_games, "ingestion_timestamp", "left").join(reloaded, "ingestion_timestamp", "left").select(
        "ingestion_timestamp", "rows",
        F.coalesce("new_games", F.lit(0)).cast("bigint").alias("new_games"),
        F.coalesce("late_games", F.lit(0)).cast("bigint").alias("late_games"),
        F.coalesce("reloaded", F.lit(0)).cast("bigint").alias("reloaded"),
        F.col("max_lag_days").cast("double").alias("max_lag_days"),
    )


def match_id_consistency(bronze: DataFrame) -> DataFrame:
    """Does each document's match id end in ``_<gameId>`` and name its file?"""
    rows = bronze.filter(F.col("info").isNotNull()).select(
        F.col("info.gameId").alias("gameId"), F.col("metadata.match_id").alias("match_id"), "source_file"
    )
    suffix = F.concat(F.lit("_"), F.col("gameId").cast("string"))
    id_ok = F.coalesce(
        F.col("match_id").endswith(suffix) & (F.char_length("match_id") > F.char_length(suffix)), F.lit(False)
    )
    file_ok = F.coalesce(F.bool_and(F.coalesce(file_key(F.col("source_file")) == F.col("match_id"), F.lit(False))),
                         F.lit(False))
    return rows.groupBy("gameId", "match_id").agg(file_ok.alias("file_ok")).select(
        "gameId", "match_id", id_ok.alias("id_ok"), "file_ok"
    )


def match_document_checks(bronze: DataFrame) -> DataFrame:
    """Structural checks of each game's surviving document."""
    copies = bronze.filter(F.col("info.gameId").isNotNull()).select(
        F.col("info.gameId").alias("gameId"),
        F.col("info.participants.puuid").alias("puuids"),
        F.col("info.participants.placement").alias("placements"),
        F.col("info.endOfGameResult").alias("result"),
        "ingestion_timestamp", "source_file",
    )
    survivor = keep_first(copies, ["gameId"], latest_load_order())
    n = F.coalesce(F.size("puuids"), F.lit(0))
    named = F.filter(F.coalesce("puuids", F.array()), lambda x: x.isNotNull())
    places = F.coalesce("placements", F.array().cast("array<bigint>"))
    places_ok = (F.size(F.filter(places, lambda x: x.isNull())) == 0) & (
        (n == 0) | (F.array_sort(places) == F.sequence(F.lit(1).cast("bigint"), F.greatest(n, F.lit(1)).cast("bigint")))
    )
    return survivor.select(
        "gameId",
        n.cast("bigint").alias("participants"),
        F.size(F.filter(F.coalesce("puuids", F.array()), lambda x: x.isNull())).cast("bigint").alias("null_players"),
        (F.size(named) - F.size(F.array_distinct(named))).cast("bigint").alias("repeated_players"),
        F.coalesce(places_ok, F.lit(False)).alias("placements_ok"),
        F.coalesce(F.col("result") == "GameComplete", F.lit(False)).alias("complete"),
    )


def failing_documents(checks: DataFrame) -> DataFrame:
    """Games whose document silver would distort: missing, repeated or misplaced players."""
    return checks.filter(
        (F.col("null_players") > 0) | (F.col("repeated_players") > 0) | ~F.col("placements_ok")
    )


def compact_bronze(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest load of each source file (every column unchanged), and
    the number of loads each file had."""
    loads = bronze.groupBy("source_file").agg(F.count(F.lit(1)).alias("__loads"))
    latest = keep_first(bronze, ["source_file"], [F.col("ingestion_timestamp").desc()])
    return latest, loads


def bronze_compaction_report(bronze: DataFrame) -> DataFrame:
    latest, loads = compact_bronze(bronze)
    return latest.join(loads, "source_file", "inner").select(
        "source_file", "ingestion_timestamp", F.col("info.gameId").alias("gameId"),
        F.col("__loads").alias("loads"),
    )


def participants_merge_report(bronze: DataFrame) -> DataFrame:
    """Inserted and updated participant keys per load run, runs in load order.

    Runs are applied oldest first and a later run's survivor always
    replaces an earlier one, so a key is inserted by the first run that
    carries it and updated by every later run that carries it again.
    Null puuids are one key per game, as in ``GROUP BY``.
    """
    keys = explode_participants(bronze, ["puuid"]).select("gameId", "puuid", "ingestion_timestamp").distinct()
    carried = keys.groupBy("ingestion_timestamp").agg(F.count(F.lit(1)).alias("__carried"))
    inserted = (
        keys.groupBy("gameId", "puuid").agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"))
        .groupBy("ingestion_timestamp").agg(F.count(F.lit(1)).alias("__inserted"))
    )
    runs = bronze.select("ingestion_timestamp").distinct()
    inserted_count = F.coalesce("__inserted", F.lit(0)).cast("bigint")
    return runs.join(carried, "ingestion_timestamp", "left").join(inserted, "ingestion_timestamp", "left").select(
        "ingestion_timestamp",
        inserted_count.alias("inserted"),
        (F.coalesce("__carried", F.lit(0)) - inserted_count).cast("bigint").alias("updated"),
    )
