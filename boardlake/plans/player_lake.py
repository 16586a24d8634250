"""Load players' league documents into a bronze table of league entries."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from boardlake.functions.text import is_json_array
from boardlake.operators.collection import RAW_FOLDERS, TFT_LEAGUE, league_entry_rows
from boardlake.plans.collection import player_league_documents
from boardlake.session import new_run_dir
from boardlake.sinks.documents import read_if_exists
from boardlake.sinks.tables import register_table


def load_league_documents(documents: DataFrame, database: str, table: str, location: str, quarantine: str) -> None:
    """Append the league entries of ``documents`` (``puuid``, ``body``) to the table at ``location``, which is registered if absent.

    Documents that are no arrays go to the table at ``quarantine``.
    Documents that either table has are skipped, so loading twice adds
    nothing.
    """
    spark, now = documents.sparkSession, F.lit(datetime.datetime.now())
    documents = documents.withColumn("source_file", F.concat(F.lit(f"{RAW_FOLDERS[TFT_LEAGUE]}/"), "puuid", F.lit(".json")))
    for path in (location, quarantine):
        held = read_if_exists(spark, path)
        if held is not None:
            documents = documents.join(held.select("source_file").distinct(), "source_file", "left_anti")
    fits = is_json_array(F.col("body"))
    documents.filter(~fits).select("source_file", "body", now.alias("ingestion_timestamp")).write.mode("append").parquet(quarantine)
    rows = league_entry_rows(documents.filter(fits)).join(documents.select("puuid", "source_file"), "puuid")
    rows.withColumn("ingestion_timestamp", now).write.mode("append").parquet(location)
    register_table(spark, database, table, location)
    spark.catalog.refreshTable(f"{database}.{table}")


def bronze_player_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every stored league document into a new table and return its entries."""
    run, database = new_run_dir(spark, "player-lake"), f"player_lake_{uuid.uuid4().hex}"
    load_league_documents(player_league_documents(spark, tables_dir), database, "player_details", f"{run}/bronze", f"{run}/quarantine")
    return spark.table(f"{database}.player_details").drop("source_file", "ingestion_timestamp")
