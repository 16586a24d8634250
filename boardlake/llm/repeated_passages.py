"""Remove passages that an earlier document already holds.

Any run of 50 words that two documents share must be found wherever it
starts in either. Hashing every run would move a row for each word of the
corpus. Instead, short anchors are hashed only where a word's place,
modulo 31, lies in a difference cover: for any two places there is a step
of at most 30 words that brings both into the cover, so two equal runs
always share an anchor. Only around shared anchors are whole runs hashed
and compared, which extends the anchors to exact matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from boardlake.llm import arrow_text
from boardlake.llm.word_runs import Words, mix
from boardlake.sources.tables import read_table

RUN_WORDS = 50
PERIOD = 31
#: The differences of these six places, modulo 31, are all numbers from 0 to 30.
COVER = (0, 1, 3, 8, 12, 18)
ANCHOR_WORDS = RUN_WORDS - PERIOD + 1


def deal(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Send on only the smallest id that holds each hash; the other rows get a hash of their own.

    Returns the hashes to compare by and whether a smaller id of this
    batch holds the same. A passage that a third of all documents share
    thus meets itself once for each batch, not once for each document.
    """
    order = np.lexsort((ids, hashes))
    h, i = hashes[order], ids[order]
    first = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1]))) if len(h) else np.empty(0, int)
    least = np.repeat(i[first], np.diff(np.append(first, len(h))))
    later = np.empty(len(h), bool)
    later[order] = i > least
    own = mix(hashes ^ mix(ids.astype(np.uint64) + np.arange(len(ids), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return np.where(later, own, hashes), later


def _anchors(batches):
    for part in arrow_text.slices(batches, "text"):
        words = Words(part["text"])
        rows, offsets = words.rows(), words.offsets
        place = np.arange(len(rows)) - offsets[:-1][rows]
        # Texts without a whole run can't share one.
        at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (place + ANCHOR_WORDS <= np.diff(offsets)[rows]) & (np.diff(offsets)[rows] >= RUN_WORDS))
        ids = part["id"].to_numpy()[rows[at]]
        hashes, later = deal(words.runs(ANCHOR_WORDS, at), ids)
        shared = np.isin(words.runs(ANCHOR_WORDS, at), words.runs(ANCHOR_WORDS, at[later])) if later.any() else later
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(part["tag"].to_numpy()[rows[at]]), pa.array(place[at].astype(np.int32)), pa.array(shared)],
            ["hash", "id", "tag", "place", "known"])


def _runs(batches):
    for part in arrow_text.slices(batches, "text"):
        words = Words(part["text"])
        rows, offsets = words.rows(), words.offsets
        places, cuts = arrow_text.runs(part["places"])
        anchors = np.repeat(offsets[:-1], np.diff(cuts)) + places
        begin = np.maximum(anchors - (RUN_WORDS - ANCHOR_WORDS), np.repeat(offsets[:-1], np.diff(cuts)))
        near = np.zeros(len(rows) + 1, np.int64)
        np.add.at(near, begin, 1)
        np.add.at(near, anchors + 1, -1)
        at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (np.arange(len(rows)) + RUN_WORDS <= offsets[1:][rows]))
        ids = part["id"].to_numpy()[rows[at]]
        hashes, later = deal(words.runs(RUN_WORDS, at), ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(words.runs(RUN_WORDS, at, 0xA0761D6478BD642F).view(np.int32)[::2]), pa.array(ids),
             pa.array(part["tag"].to_numpy()[rows[at]]), pa.array((at - offsets[:-1][rows[at]]).astype(np.int32)), pa.array(later)],
            ["hash", "check", "id", "tag", "place", "known"])


def _cut(batches):
    for part in arrow_text.slices(batches, "text"):
        words = Words(part["text"])
        places, cuts = arrow_text.runs(part["places"])
        begin = np.repeat(words.offsets[:-1], np.diff(cuts)) + places
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + RUN_WORDS, -1)
        keep = np.cumsum(edges)[:-1] == 0
        counts = np.diff(words.offsets)
        removed = counts - np.diff(np.concatenate(([0], np.cumsum(keep)))[words.offsets])
        texts = [words.text(i, keep[a:b]).decode() for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:]))]
        yield pa.RecordBatch.from_arrays([part["id"], pa.array(counts), pa.array(removed), pa.array(texts, pa.string())], ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a run of 50 words that covers it also starts in a
    document with a smaller ``doc_id``; what is removed elsewhere doesn't
    matter. Kept words are joined by one space. Rows without an id come
    after all others, rows with the same id aren't compared with each
    other, and null texts count as empty.
    """
    last = F.lit(2**63 - 1)
    # Both joins below take these columns, so that Spark deals out the texts only once.
    rows = docs.select(F.coalesce("doc_id", last).alias("id"), F.coalesce("text", F.lit("")).alias("text")).select("id", F.hash("text").alias("tag"), "text")
    anchors = rows.mapInArrow(_anchors, "hash long, id long, tag int, place int, known boolean")
    alike = Window.partitionBy("hash")
    shared = anchors.withColumn("shared", F.col("known") | (F.min("id").over(alike) < F.max("id").over(alike))).filter("shared")
    around = shared.groupBy("id", "tag").agg(F.collect_set("place").alias("places"))
    runs = rows.join(around, ["id", "tag"]).mapInArrow(_runs, "hash long, check int, id long, tag int, place int, known boolean")
    repeated = runs.withColumn("least", F.min("id").over(Window.partitionBy("hash", "check"))).filter("known or least < id")
    places = repeated.groupBy("id", "tag").agg(F.collect_set("place").alias("places"))
    marked = rows.join(places, ["id", "tag"], "left").withColumn("places", F.coalesce("places", F.array().cast("array<int>")))
    cut = marked.mapInArrow(_cut, "id long, n_words long, n_removed long, kept_text string")
    return cut.select(F.nullif("id", last).alias("doc_id"), "n_words", "n_removed", "kept_text")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents; kept texts are returned as digests."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
