"""Publish collected documents into one table by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlake.operators.ladder import ladder_snapshot_entries
from boardlake.operators.snapshots import snapshot_documents
from boardlake.plans.collection import publishable_documents
from boardlake.session import new_run_dir
from boardlake.sinks.documents import publish, published
from boardlake.sources.tables import COLLECTION_JOBS, LADDER_ENTRIES, LEADERBOARDS, read_table


def raw_document_publish(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish every stored raw document into the table at ``path``, by default a new one, and return that table."""
    path = path or new_run_dir(spark, "raw-documents")
    publish(publishable_documents(spark, tables_dir), path)
    return published(spark, path)


def snapshot_publish(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish all ladder scans and leaderboards with their id lists into the table at ``path``, by default a new one, and return it."""
    path = path or new_run_dir(spark, "snapshots")
    entries = ladder_snapshot_entries(read_table(spark, tables_dir, COLLECTION_JOBS), read_table(spark, tables_dir, LADDER_ENTRIES))
    publish(snapshot_documents(entries, read_table(spark, tables_dir, LEADERBOARDS)), path)
    return published(spark, path)
