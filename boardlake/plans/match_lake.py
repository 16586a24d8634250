"""Load match documents from JSON files into bronze, and rebuild silver from it."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from boardlake.functions.text import file_key, is_json_object
from boardlake.operators.collection import match_load_summary
from boardlake.operators.json_types import misfits, type_profile
from boardlake.plans.collection import new_match_documents
from boardlake.plans.refresh import refresh_silver
from boardlake.session import new_run_dir, shared_dir
from boardlake.sinks.documents import read_if_exists
from boardlake.sinks.tables import register_table
from boardlake.sources import schemas
from boardlake.sources.json_files import land_documents, read_documents
from boardlake.sources.tables import MATCH_RESPONSES, bronze_matches, read_table

#: Where the collector's files come from; they are known by this path in bronze.
LANDING = "file:/landing/tft/match_details/"
BRONZE_SCHEMA = f"_corrupt_record string, info {schemas.INFO}, metadata {schemas.METADATA}, ingestion_timestamp timestamp, source_file string"
QUARANTINE_SCHEMA = "source_file string, body string, misfits array<string>, ingestion_timestamp timestamp"


class SchemaMismatchError(ValueError):
    """The bronze table doesn't have the declared columns."""


def _check_schema(found: StructType, declared: StructType) -> None:
    plain = lambda schema: {field.name: field.dataType.simpleString() for field in schema.fields}
    if plain(found) != plain(declared):
        different = sorted(name for name, _ in set(plain(found).items()) ^ set(plain(declared).items()))
        raise SchemaMismatchError(f"columns missing, unknown or of another type: {', '.join(different)}")


def load_match_files(spark: SparkSession, folder: str, database: str, table: str, location: str, quarantine: str,
                     source_root: str | None = None) -> datetime.datetime:
    """Append the JSON files below ``folder`` to the bronze table; returns the load time that its rows carry.

    The table is registered over ``location`` if it is absent, and its
    schema is checked before anything is written. Files that hold a value
    which their column can't take, or no JSON object at all, go to the
    table at ``quarantine`` with the paths of those values. Files that are
    already in either table are skipped, so loading twice adds nothing.
    """
    shared_dir(spark)
    declared = spark.createDataFrame([], BRONZE_SCHEMA).schema
    if not spark.catalog.tableExists(f"{database}.{table}"):
        if read_if_exists(spark, location) is None:
            spark.createDataFrame([], declared).write.parquet(location)
        register_table(spark, database, table, location)
    bronze = spark.table(f"{database}.{table}")
    _check_schema(bronze.schema, declared)

    files = read_documents(spark, folder, source_root).join(bronze.select("source_file"), "source_file", "left_anti")
    held_back = read_if_exists(spark, quarantine)
    if held_back is not None:
        files = files.join(held_back.select("source_file"), "source_file", "left_anti")
    last = bronze.agg(F.max("ingestion_timestamp")).first()[0]
    now = datetime.datetime.now()
    loaded_at = now if last is None or last < now else last + datetime.timedelta(seconds=1)

    content = StructType([declared["info"], declared["metadata"]])
    judged = files.withColumn("misfits", misfits(F.col("body"), content)).withColumn("ingestion_timestamp", F.lit(loaded_at)).checkpoint()
    judged.filter(F.size("misfits") > 0).select("source_file", "body", "misfits", "ingestion_timestamp").write.mode("append").parquet(quarantine)
    parsed = judged.filter(F.size("misfits") == 0).withColumn("document", F.from_json("body", content))
    parsed.select(F.lit(None).cast("string").alias("_corrupt_record"), "document.info", "document.metadata", "ingestion_timestamp", "source_file").select(
        *bronze.columns).write.insertInto(f"{database}.{table}")
    spark.catalog.refreshTable(f"{database}.{table}")
    return loaded_at


def bronze_match_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the newly fetched match documents into a bronze table of their own and say what each one holds."""
    run, database = new_run_dir(spark, "match-load"), f"match_load_{uuid.uuid4().hex}"
    land_documents(_named(new_match_documents(spark, tables_dir)), f"{run}/landing")
    load_match_files(spark, f"{run}/landing", database, "match_details", f"{run}/bronze", f"{run}/quarantine", LANDING)
    loaded = spark.table(f"{database}.match_details")
    return match_load_summary(loaded.select(file_key(F.col("source_file")).alias("match_id"), F.struct("info").alias("doc")))


def _named(documents: DataFrame) -> DataFrame:
    return documents.select(F.concat("match_id", F.lit(".json")).alias("name"), "body")


def rows_by_game(spark: SparkSession, database: str, loaded_at: datetime.datetime) -> DataFrame:
    """Per game of the silver tables in ``database``: whether it came with the load of ``loaded_at``, and its rows in each table."""
    games = spark.table(f"{database}.tft_matches").filter(F.col("gameId").isNotNull()).select(
        "gameId", (F.col("ingestion_timestamp") == F.lit(loaded_at)).alias("added"))
    for name in ("participants", "units", "unit_items", "traits"):
        counts = spark.table(f"{database}.tft_{name}").groupBy("gameId").agg(F.count(F.lit(1)).alias(name))
        games = games.join(counts, "gameId", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return games


def match_lake_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring newly fetched match documents into a copy of the lake.

    Lands each document as a file, loads the files into bronze, rebuilds
    the silver tables and shows what each game now holds. The stored
    tables stay as they are.
    """
    run, database = new_run_dir(spark, "match-lake"), f"match_lake_{uuid.uuid4().hex}"
    land_documents(_named(new_match_documents(spark, tables_dir)), f"{run}/landing")
    bronze_matches(spark, tables_dir).write.parquet(f"{run}/bronze")
    loaded_at = load_match_files(spark, f"{run}/landing", database, "match_details", f"{run}/bronze", f"{run}/quarantine", LANDING)
    refresh_silver(spark, spark.table(f"{database}.match_details"), f"{run}/silver", database)
    return rows_by_game(spark, database, loaded_at)


def match_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and types the fetched match documents hold, and whether bronze takes them."""
    responses = read_table(spark, tables_dir, MATCH_RESPONSES)
    bronze = bronze_matches(spark, tables_dir).schema
    return type_profile(responses.filter((F.col("status") == 200) & is_json_object(F.col("body"))), StructType([bronze["info"], bronze["metadata"]]))
