"""Encode documents into token ids and decode ids into text.

Both run as Arrow batches inside the scan's own stage, with no shuffle: a
lost task repeats one file split. The vocabulary file is read once and
broadcast; its size doesn't depend on the corpus.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from boardlake.llm import arrow_text
from boardlake.llm.byte_pairs import TextEncoder, Vocabulary
from boardlake.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"


def vocabulary_definition(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def _encoder(definition: str, special_tokens: bool) -> TextEncoder:
    return TextEncoder(_vocabulary(definition), special_tokens)


def encode(docs: DataFrame, definition: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
           special_tokens: bool = True) -> DataFrame:
    """Return the ``keep`` columns and ``token_ids``, one row for each row of ``docs``.

    Null and empty texts get an empty list, and repeated rows stay
    repeated. Other columns are left out, so their names can't clash.
    With ``special_tokens`` their strings in a text become their ids;
    without, they are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(*keep, F.col(text).alias("__text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("token_ids", ArrayType(IntegerType(), False), False)])

    def run(batches):
        encoder = _encoder(shared.value, special_tokens)
        for part in arrow_text.slices(batches, "__text"):
            ids, offsets = encoder.encode(arrow_text.texts(part, "__text"))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], arrow_text.ragged(ids, offsets)], [*part.schema.names[:-1], "token_ids"])

    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` spell, special tokens included.

    Ids that spell no whole characters give U+FFFD for what is broken;
    a null list gives the empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    rows = encoded.drop("decoded").withColumn("token_ids", F.coalesce("token_ids", F.array().cast("array<int>")))
    schema = StructType([*rows.schema.fields, StructField("decoded", StringType(), False)])

    def run(batches):
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                ids, offsets = arrow_text.runs(part["token_ids"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vocabulary.decode(ids, offsets), pa.string())], [*part.schema.names, "decoded"])

    return rows.mapInArrow(run, schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; per document the token count and digests of ids and decoded text."""
    definition = vocabulary_definition()
    decoded = decode(encode(read_table(spark, tables_dir, "documents"), definition), definition)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
