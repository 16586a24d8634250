"""Load the stored tables of a lakehouse folder.

Each table is one Parquet dataset named ``<table>.parquet`` under the
folder. Reads are lazy: Catalyst prunes columns (nested struct fields
included) and pushes filters into the scan of whatever the caller uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BRONZE_MATCHES = "match_details"
LADDER_ENTRIES = "ladder_entries"
LEADERBOARDS = "leaderboards"
PLAYER_DOCUMENTS = "player_documents"
MATCH_HISTORIES = "match_histories"
MATCH_RESPONSES = "match_responses"
COLLECTION_JOBS = "collection_jobs"


def read_table(spark: SparkSession, tables_dir: str, name: str, fields: str | None = None) -> DataFrame:
    """Read table ``name`` stored under ``tables_dir``, or only the ``fields`` of a schema string."""
    reader = spark.read.schema(fields) if fields else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bronze_matches(spark: SparkSession, tables_dir: str, fields: str | None = None) -> DataFrame:
    """The bronze match documents.

    With ``fields``, a schema string, the scan reads only the columns and
    nested fields that it names. Catalyst alone reads whole structs as
    soon as a filter stands between an explode and its use.
    """
    return read_table(spark, tables_dir, BRONZE_MATCHES, fields)


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)
