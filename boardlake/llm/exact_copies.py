"""Find and drop documents whose texts are identical.

Digests sort out the texts that nobody shares, so only possible copies
move between machines with their text. Those are merged in three steps,
and each groups by the whole text, never by the digest alone: within a
task (Spark combines before it shuffles), within salted parts of a
digest, and over the winners of the parts. A text held by a third of all
documents thus reaches no task as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boardlake.sources.tables import read_table

SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _with_digest(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The whole row as ``row``, beside its text (null: empty), digest and salt."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").alias("doc_id"), text.alias("text"), digest(text).alias("digest"))


def _shared(rows: DataFrame) -> DataFrame:
    """Digests of more than one row."""
    return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest")


def _salt() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of its text.

    ``keep_id`` is the largest ``doc_id`` of the group; ids that are null
    lose to any other. ``group_size`` counts rows. A row that repeats both
    id and text counts, but is returned once. A weak ``digest`` costs time
    and never merges different texts.
    """
    rows = _with_digest(docs, digest)
    shared = _shared(rows)
    alone = rows.select("doc_id", "digest").join(shared, "digest", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    candidates = rows.select("doc_id", "text", "digest").join(shared, "digest", "left_semi")
    parts = candidates.groupBy("digest", "text", _salt().alias("salt")).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    winners = parts.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    members = candidates.join(winners, ["digest", "text"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest").distinct()
    return alone.unionByName(members)


def without_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The rows of ``docs`` with one row for each text: that of the largest ``doc_id``, any one of rows that tie."""
    rows = _with_digest(docs, digest)
    shared = _shared(rows)
    alone = rows.select("row", "digest").join(shared, "digest", "left_anti").select("row.*")
    candidates = rows.join(shared, "digest", "left_semi")
    largest = F.struct(F.col("doc_id").isNotNull(), "doc_id")
    parts = candidates.groupBy("digest", "text", _salt().alias("salt")).agg(F.max_by("row", largest).alias("row"), F.max("doc_id").alias("doc_id"))
    winners = parts.groupBy("digest", "text").agg(F.max_by("row", largest).alias("row"))
    return alone.unionByName(winners.select("row.*"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by identical text."""
    groups = copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
