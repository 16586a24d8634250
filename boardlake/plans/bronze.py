"""Reports over the bronze match table itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlake.operators import bronze
from boardlake.sources.tables import bronze_matches


def bronze_corrupt_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.bronze_corrupt_files(bronze_matches(spark, tables_dir))


def bronze_reload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.bronze_reload_report(bronze_matches(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.late_arrival_report(bronze_matches(spark, tables_dir))


def match_id_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = "info struct<gameId bigint>, metadata struct<match_id string>, source_file string"
    return bronze.match_id_consistency(bronze_matches(spark, tables_dir, fields))


def match_document_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.match_document_checks(bronze_matches(spark, tables_dir))


def bronze_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = "info struct<gameId bigint>, ingestion_timestamp timestamp, source_file string"
    return bronze.bronze_compaction_report(bronze_matches(spark, tables_dir, fields))


def participants_merge_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = "info struct<gameId bigint, participants array<struct<puuid string>>>, ingestion_timestamp timestamp, source_file string"
    return bronze.participants_merge_report(bronze_matches(spark, tables_dir, fields))
