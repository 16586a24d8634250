"""Prepare a corpus for training: judge, deduplicate, mix and encode documents.

Each stage takes what the one before it kept and is written out before
the next one starts, so a lost executor repeats part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlake.llm.exact_copies import without_copies
from boardlake.llm.mixing import mixed
from boardlake.llm.near_copies import without_near_copies
from boardlake.llm.quality import accepted_documents
from boardlake.llm.tokens import encode, vocabulary_definition
from boardlake.session import new_run_dir
from boardlake.sources.tables import read_table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return accepted_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their weights, with as many tokens as that allows.

    No document is used twice: copies were just removed.
    """
    return mixed(docs, budget_share=None, max_epochs=1)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; returns ``doc_id``, ``lang``, ``source`` and ``token_ids``."""
    return encode(docs, vocabulary_definition(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
