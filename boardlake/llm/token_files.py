"""Write a corpus as compact token files and read it back.

Ids are renumbered by how often the corpus uses them, so that the common
ones fit one byte. Each document then holds two byte strings: ``control``
has two bits for each id, the number of its bytes less one, four ids to a
byte from the lowest bits up; ``data`` has the ids' bytes, lowest first.
Reading needs no loop over ids: a table of 256 rows gives the four
lengths behind each control byte.

Files are Parquet, so Spark's committer publishes them whole or not at
all. Documents lie in ascending order of their id, within a shard and
from shard to shard.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from boardlake.llm import arrow_text
from boardlake.llm.byte_pairs import WORDS, Vocabulary, gather
from boardlake.llm.tokens import vocabulary_definition
from boardlake.session import new_run_dir
from boardlake.sources.tables import read_table

END_OF_DOCUMENT = 2
#: The bytes of each of the four ids behind a control byte.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


class TokenLibrary:
    """Ids as the ``tokenizers`` library gives them for a byte-level vocabulary.

    They come from ``tiktoken`` over the same tokens and merges, which
    takes a fifth of the time. ``tiktoken`` merges the lowest ids first, so
    vocabularies whose ids don't follow the order of merges are refused.
    """

    def __init__(self, definition: str):
        vocabulary = Vocabulary(definition)
        if (np.diff(vocabulary.merged) <= 0).any():
            raise ValueError("ids don't follow the order of merges")
        plain = {vocabulary.spelling(i): i for i in range(vocabulary.size) if i not in vocabulary.special.values()}
        self.encoding = tiktoken.Encoding("corpus", pat_str=WORDS.pattern, mergeable_ranks=plain, special_tokens=vocabulary.special)
        self.size = vocabulary.size

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def _library(definition: str) -> TokenLibrary:
    return TokenLibrary(definition)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``tokens``, how many ids its ``text`` has, in place of the text. Null texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in docs.columns if c != "text"]
    rows = docs.select(*kept, "text")
    schema = StructType([*rows.schema.fields[:-1], StructField("tokens", LongType())])

    def run(batches):
        library = _library(shared.value)
        for part in arrow_text.slices(batches, "text"):
            counts = [len(library.encode(text)) for text in arrow_text.texts(part, "text")]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(counts, pa.int64())], [*kept, "tokens"])

    return rows.mapInArrow(run, schema)


def pack(ranks: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The ``control`` and ``data`` columns of ragged ``ranks``."""
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    counts = np.diff(offsets)
    blocks = np.concatenate(([0], np.cumsum((counts + 3) // 4)))
    codes = np.zeros(int(blocks[-1]) * 4, np.uint8)
    codes[np.repeat(4 * blocks[:-1] - offsets[:-1], counts) + np.arange(len(ranks))] = sizes - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return arrow_text.binary(control, blocks), arrow_text.binary(data, np.concatenate(([0], np.cumsum(sizes)))[offsets])


def unpack(counts: np.ndarray, control: pa.Array, data: pa.Array) -> np.ndarray:
    """The ranks of all rows, joined; ``counts`` says how many each row has."""
    codes, blocks = arrow_text.runs(control)
    sizes, _ = gather(LENGTHS[codes].ravel(), 4 * blocks[:-1], counts)
    raw, _ = arrow_text.runs(data)
    starts = np.cumsum(sizes) - sizes
    ranks = np.zeros(len(sizes), np.uint32)
    for k in range(4):
        some = np.flatnonzero(sizes > k)
        ranks[some] |= raw[starts[some] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def ids_by_frequency(docs: DataFrame, definition: str, end_id: int = END_OF_DOCUMENT) -> list[int]:
    """All ids of the vocabulary, those that ``docs`` uses most first; ties by id.

    Every document counts. Tasks send one count for each id they met, so
    what reaches the driver is bounded by the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        library = _library(shared.value)
        seen = np.zeros(library.size, np.int64)
        for part in arrow_text.slices(batches, "text"):
            found = [library.encode(text) for text in arrow_text.texts(part, "text")]
            seen += np.bincount(np.concatenate(found), minlength=library.size)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["id", "n"])

    counts = docs.select("text").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    used = {r["id"]: r["n"] for r in counts.collect()}
    used[end_id] = used.get(end_id, 0) + docs.count()
    return sorted(range(max(Vocabulary(definition).size, end_id + 1)), key=lambda i: (-used.get(i, 0), i))


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode ``docs`` (doc_id, text) into token files under the new folder ``path``.

    ``end_id`` follows each document. Null texts count as empty, rows
    without an id come first, and rows that share an id lie side by side.
    ``path``/ranks lists the ids by rank.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    by_rank = ids_by_frequency(docs, definition, end_id)
    spark.createDataFrame([(by_rank,)], "ids array<int>").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.empty(len(by_rank), np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast((definition, rank_of))

    def run(batches):
        definition, rank_of = shared.value
        library, before = _library(definition), 0
        for part in arrow_text.slices(batches, "text"):
            end = np.array([end_id], np.uint32)
            found = [x for text in arrow_text.texts(part, "text") for x in (library.encode(text), end)]
            ids, offsets = np.concatenate(found), np.cumsum([0, *map(len, found)])[::2]
            control, data = pack(rank_of[ids], offsets)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(before + offsets[:-1]), pa.array(np.diff(offsets)), control, data],
                ["doc_id", "shard_start", "n_tokens", "control", "data"])
            before += int(offsets[-1])

    # Dealing out the texts, not the tokens, keeps the sampling of ranges from encoding anything.
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(run, "doc_id long, shard_start long, n_tokens long, control binary, data binary")
    files.withColumn("shard", F.spark_partition_id()).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files at ``path``: ``doc_id``, ``start`` (the ids before it), ``n_tokens``, ``token_ids``."""
    by_rank = spark.sparkContext.broadcast(np.array(spark.read.parquet(f"{path}/ranks").first()["ids"], np.int32))
    shards = spark.read.parquet(f"{path}/shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_at"))

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                counts = part["n_tokens"].to_numpy()
                ids = by_rank.value[unpack(counts, part["control"], part["data"])]
                yield pa.RecordBatch.from_arrays(
                    [part["shard"], part["doc_id"], part["shard_start"], part["n_tokens"], arrow_text.ragged(ids, np.concatenate(([0], np.cumsum(counts))))],
                    ["shard", "doc_id", "shard_start", "n_tokens", "token_ids"])

    decoded = shards.select("shard", "doc_id", "shard_start", "n_tokens", "control", "data").mapInArrow(
        run, "shard int, doc_id long, shard_start long, n_tokens long, token_ids array<int>")
    # One row for each shard: a shard holds a bounded share of the corpus, and the list of shards is short.
    return decoded.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("shard_at") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, over the ids as little-endian unsigned 32-bit integers."""

    def run(batches):
        for batch in batches:
            ids, offsets = arrow_text.runs(batch["token_ids"])
            raw = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    path = new_run_dir(spark, "token-files")
    write_tokens(read_table(spark, tables_dir, "documents"), path, vocabulary_definition())
    return checksums(read_tokens(spark, path))
