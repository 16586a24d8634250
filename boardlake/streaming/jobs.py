"""Streaming jobs over landing folders of bronze rows, responses and histories.

Every job reads Parquet files from a landing folder with a declared
schema, runs with a checkpoint folder (progress and operator state), and
writes an idempotent per-batch log; ``run_*`` functions drive a job until
the folder is drained (``availableNow``) and return the resulting table.
Restarting with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark import cloudpickle
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from boardlake.functions.numeric import round_ratio_half_up
from boardlake.functions.text import is_json_object
from boardlake.functions.time import utc_hour_of_millis
from boardlake.operators import collection, silver
from boardlake.operators.dedupe import keep_first
from boardlake.streaming import state_updates
from boardlake.streaming.changelog import latest_by_key, read_log, write_batch
from boardlake.streaming.state_updates import HOURLY_DELTA, HOURLY_STATE

cloudpickle.register_pickle_by_value(state_updates)

#: Files a batch takes at most, so that a backlog neither comes file by file nor all at once.
FILES_PER_BATCH = 1000

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    _finish(query)


def _run_with_state_on_disk(spark: SparkSession, writer, checkpoint_dir: str) -> None:
    """``_run`` for state that outgrows the executors' memory. A query takes its settings when it starts."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    _finish(query)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Bronze ingest ---------------------------------------------------------------

INGEST_SCHEMA = f"match_id string, doc {collection.schemas.MATCH_DOCUMENT}, ingestion_timestamp timestamp, source_file string"


def run_bronze_ingest(spark: SparkSession, responses_landing: str, response_schema, held_bronze: DataFrame,
                      out_dir: str, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load each usable match document once, in arrival order.

    A batch keeps, per match id, its earliest usable response, drops ids
    already held at the start or loaded by an earlier batch, and writes
    the whole parsed documents (with load time and source) to ``out_dir/loaded``;
    bodies that fail to parse go to ``out_dir/quarantine``.
    """
    held_at_start = collection.held_match_ids(held_bronze)
    loaded_dir = f"{out_dir}/loaded"
    quarantine_dir = f"{out_dir}/quarantine"

    def load(batch: DataFrame, batch_id: int) -> None:
        earlier = read_log(spark, loaded_dir, "match_id string", before=batch_id).select("match_id")
        candidates = batch.filter(F.col("status") == 200)
        usable = keep_first(
            candidates.filter(is_json_object(F.col("body"))), ["match_id"],
            [F.col("requested_at").asc(), F.col("body").asc()],
        )
        fresh = usable.join(held_at_start, "match_id", "left_anti").join(earlier, "match_id", "left_anti")
        parsed = fresh.select(
            "match_id", F.from_json("body", collection.schemas.MATCH_DOCUMENT).alias("doc"),
            F.current_timestamp().alias("ingestion_timestamp"), F.concat(F.lit("response:"), F.col("match_id")).alias("source_file"))
        write_batch(parsed, loaded_dir, batch_id)
        bad = candidates.filter(~is_json_object(F.col("body")) & F.col("body").isNotNull()).select(
            "match_id", "requested_at", "body"
        )
        write_batch(bad, quarantine_dir, batch_id)

    stream = _stream(spark, responses_landing, response_schema, files_per_batch)
    _run(stream.writeStream.foreachBatch(load), checkpoint_dir)
    return collection.match_load_summary(read_log(spark, loaded_dir, INGEST_SCHEMA))


# Silver participants ---------------------------------------------------------

def run_silver_participants(spark: SparkSession, bronze_landing: str, bronze_schema, out_dir: str,
                            checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Upsert participant survivors per batch; state is keyed by (gameId, puuid).

    The streaming aggregation keeps, per key, the greatest
    (load time, source file, -position) copy in the state store and emits
    only keys whose survivor changed; each batch's changes go to the log.
    """
    fields = ["puuid", *silver.PARTICIPANT_FIELDS]
    rows = silver.explode_participants(_stream(spark, bronze_landing, bronze_schema, files_per_batch), fields)
    best = F.max(F.struct(
        F.col("ingestion_timestamp").alias("ts"), F.col("source_file").alias("file"),
        (-F.col("position")).alias("neg_position"),
        *[F.col(f).alias(f) for f in silver.PARTICIPANT_FIELDS],
    )).alias("s")
    survivors = rows.groupBy("gameId", "puuid").agg(best).select(
        "gameId", "puuid", *[F.col(f"s.{f}").alias(f) for f in silver.PARTICIPANT_FIELDS],
        F.col("s.ts").alias("ingestion_timestamp"), F.col("s.file").alias("source_file"),
    )
    log_dir = f"{out_dir}/changes"
    writer = survivors.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, log_dir, batch_id)
    )
    _run(writer, checkpoint_dir)
    schema = ", ".join(f"{n} {t}" for n, t in _participant_types())
    return latest_by_key(read_log(spark, log_dir, schema), ["gameId", "puuid"])


def _participant_types() -> list[tuple[str, str]]:
    return [
        ("gameId", "bigint"), ("puuid", "string"), ("placement", "bigint"), ("level", "bigint"),
        ("gold_left", "bigint"), ("last_round", "bigint"), ("players_eliminated", "bigint"),
        ("riotIdGameName", "string"), ("time_eliminated", "double"), ("total_damage_to_players", "bigint"),
        ("ingestion_timestamp", "timestamp"), ("source_file", "string"),
    ]


# Per-game survivors with retraction -----------------------------------------

def run_hourly_games(spark: SparkSession, bronze_landing: str, bronze_schema, out_dir: str,
                     checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Games and player slots per UTC hour of play, each game counted once.

    State per game holds its surviving copy; a newer copy retracts the old
    contribution and adds its own, so a reload never double-counts and a
    game loaded weeks late still lands in its own hour (no watermark drops
    it).
    """
    stream = _stream(spark, bronze_landing, bronze_schema, files_per_batch)
    copies = stream.filter(F.col("info.gameId").isNotNull() & F.col("info.game_datetime").isNotNull()).select(
        F.col("info.gameId").alias("gameId"),
        F.col("ingestion_timestamp").alias("ts"), F.col("source_file").alias("file"),
        utc_hour_of_millis(F.col("info.game_datetime")).alias("hour"),
        F.coalesce(F.size("info.participants"), F.lit(0)).cast("bigint").alias("players"),
    )
    deltas = copies.groupBy("gameId").applyInPandasWithState(
        state_updates.hourly_update, HOURLY_DELTA, HOURLY_STATE, "append", GroupStateTimeout.NoTimeout
    )
    log_dir = f"{out_dir}/deltas"
    _run(deltas.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, log_dir, batch_id)), checkpoint_dir)
    log = read_log(spark, log_dir, HOURLY_DELTA)
    totals = log.groupBy("hour").agg(F.sum("games").alias("games"), F.sum("players").alias("players"))
    return totals.filter(F.col("games") > 0).select("hour", F.col("games").cast("bigint"), F.col("players").cast("bigint"))


TRAIT_DELTA = "trait_name string, games bigint, top4 bigint"


def _trait_counts(copies: Column, games: int) -> Column:
    """``games`` for every distinct trait of a player in one game, and as many top-four finishes if the surviving copy is one."""
    top4 = F.when(F.array_max(copies)["top4"], games).otherwise(0)
    names = F.array_distinct(F.flatten(F.transform(copies, lambda copy: copy["names"])))
    return F.transform(names, lambda name: F.struct(name.alias("trait_name"), F.lit(games).alias("games"), top4.alias("top4")))


def run_trait_top4(spark: SparkSession, bronze_landing: str, bronze_schema, out_dir: str,
                   checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Trait top-four statistics kept current as bronze rows arrive.

    The state holds, per player and game, what each loaded copy says of
    traits and placement, and which batch brought it. A batch emits, per
    trait, what its boards count for now less what they counted for without
    the batch (the silver rules), so a reloaded game replaces its earlier
    copy. The per-trait totals are the sum of all emitted changes.
    """
    stream = _stream(spark, bronze_landing, bronze_schema, files_per_batch)
    players = silver.explode_participants(stream, ["puuid", "placement", "traits"]).filter(
        F.col("gameId").isNotNull() & F.col("puuid").isNotNull()
    )
    # Within a batch the current time is one fixed value, also when the batch is run again.
    copy = F.struct(
        F.col("ingestion_timestamp").alias("ts"), F.col("source_file").alias("file"), (-F.col("position")).alias("neg_position"),
        F.coalesce(F.col("placement") <= 4, F.lit(False)).alias("top4"),
        F.coalesce(F.col("traits.name"), F.array().cast("array<string>")).alias("names"),
        F.current_timestamp().alias("batch_time"),
    )
    boards = players.select("gameId", "puuid", copy.alias("copy")).groupBy("gameId", "puuid").agg(
        F.collect_list("copy").alias("copies")).select("copies", F.current_timestamp().alias("batch_time"))
    earlier = F.filter("copies", lambda copy: copy["batch_time"] != F.col("batch_time"))
    changes = boards.select(F.explode(F.concat(_trait_counts(F.col("copies"), 1), _trait_counts(earlier, -1))).alias("change")).select("change.*")
    log_dir = f"{out_dir}/deltas"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        by_trait = batch.groupBy("trait_name").agg(F.sum("games").alias("games"), F.sum("top4").alias("top4"))
        write_batch(by_trait.filter("games <> 0 or top4 <> 0"), log_dir, batch_id)

    _run_with_state_on_disk(spark, changes.writeStream.outputMode("update").foreachBatch(write_changes), checkpoint_dir)
    totals = read_log(spark, log_dir, TRAIT_DELTA).groupBy("trait_name").agg(
        F.sum("games").alias("games_played"), F.sum("top4").alias("top4_count")
    ).filter(F.col("games_played") > 0)
    return totals.select(
        "trait_name", F.col("games_played").cast("bigint"), F.col("top4_count").cast("bigint"),
        round_ratio_half_up(F.col("top4_count"), F.col("games_played"), 4).alias("top4_rate"),
    )


# Pending match ids -----------------------------------------------------------

LISTING_SCHEMA = "match_id string, source_file string, fetched_at timestamp"


def run_pending_match_ids(spark: SparkSession, histories_landing: str, history_schema, held_bronze: DataFrame,
                          out_dir: str, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Listed match ids not held yet: first listing time and number of listing files.

    One stream writes each id to ``out_dir/new_ids`` when it is first seen
    and never again, for a crawler to follow. A second one logs who listed
    it when, which the returned numbers come from.
    """
    stream = _stream(spark, histories_landing, history_schema, files_per_batch)
    listed = (
        stream.select("source_file", "fetched_at", F.explode("match_ids").alias("match_id"))
        .filter(F.col("match_id").isNotNull())
        .join(collection.held_match_ids(held_bronze), "match_id", "left_anti")
    )
    new_ids, listings = f"{out_dir}/new_ids", f"{out_dir}/listings"
    _run(listed.select("match_id").dropDuplicates().writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, new_ids, batch_id)), f"{checkpoint_dir}/new_ids")
    _run(listed.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(_first_listings(batch), listings, batch_id)), f"{checkpoint_dir}/listings")
    numbers = _first_listings(read_log(spark, listings, LISTING_SCHEMA)).groupBy("match_id").agg(
        F.min("fetched_at").alias("first_listed_at"), F.count(F.lit(1)).alias("listed_by"))
    return read_log(spark, new_ids, "match_id string").select("match_id").join(numbers, "match_id")


def _first_listings(listings: DataFrame) -> DataFrame:
    """The earliest time at which each file listed each id."""
    return listings.groupBy("match_id", "source_file").agg(F.min("fetched_at").alias("fetched_at"))
