import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from boardlake.llm.byte_pairs import TextEncoder, Vocabulary
from boardlake.llm.token_files import TokenLibrary, pack, read_tokens, token_file_checksums, unpack, write_tokens
from boardlake.llm.tokens import decode, encode, token_digests, vocabulary_definition
from boardlake.session import new_run_dir
from boardlake.sources.tables import read_table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


@pytest.fixture(scope="module")
def definition():
    return vocabulary_definition()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def odd_texts():
    rng = random.Random(1)
    pieces = [*"ab  \n\t'sdlvetrm12²½.,! 　éß漢字😀\x1c\x1f\x85\x00​Ⅷ٣﻿", "<|endoftext|>", "'ll", "'re", " the", "  "]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(5000)]
    return texts + ["", " ", "a" * 3000, "ab" * 700 + " " * 900, "x" * 257, "<|endoftext|>", "\n\n\n", "some words, some more words"]


def test_ids_equal_the_librarys(definition, library):
    texts = odd_texts()
    vocabulary, other = Vocabulary(definition), TokenLibrary(definition)
    ids, offsets = TextEncoder(vocabulary, memory_chars=10_000).encode(texts)
    known = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for text, a, b, expected in zip(texts, offsets, offsets[1:], known):
        assert ids[a:b].tolist() == other.encode(text).tolist() == expected, text[:80]
    assert vocabulary.decode(ids, offsets) == [library.decode(x, skip_special_tokens=False) for x in known]
    plain, _ = TextEncoder(vocabulary, special_tokens=False).encode(["<|endoftext|>"])
    library.encode_special_tokens = True
    assert plain.tolist() == library.encode("<|endoftext|>", add_special_tokens=False).ids
    library.encode_special_tokens = False


def test_library_refuses_ids_out_of_merge_order(definition):
    changed = json.loads(definition)
    merges = changed["model"]["merges"]
    merges[5], merges[6] = merges[6], merges[5]
    with pytest.raises(ValueError, match="order of merges"):
        TokenLibrary(json.dumps(changed))


def test_packed_ids_come_back():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 8], np.uint32)
    offsets = np.array([0, 0, 1, 6, 9, 9])
    control, data = pack(ranks, offsets)
    assert unpack(np.diff(offsets), control, data).tolist() == ranks.tolist()
    assert unpack(np.diff(offsets)[2:], control.slice(2), data.slice(2)).tolist() == ranks[1:].tolist()
    empty = pack(ranks[:0], np.array([0]))
    assert unpack(np.array([], int), *empty).tolist() == []


def test_encode_and_decode_rows(spark, definition, library):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, "hello  world", 6), (3, "", 7)], "doc_id long, text string, token_ids int")
    rows = decode(encode(docs, definition), definition).collect()
    hello = library.encode("hello  world").ids
    assert sorted((str(r.doc_id), list(r.token_ids), r.decoded) for r in rows) == [("1", [], ""), ("1", [], ""), ("3", [], ""), ("None", hello, "hello  world")]
    assert decode(encode(docs.limit(0), definition), definition).count() == 0


def test_token_files_keep_the_order(spark, definition, library):
    docs = spark.createDataFrame([(i * 7 % 100, f"text {i} " * (i % 5)) for i in range(100)] + [(None, None)], "doc_id long, text string").repartition(5)
    path = new_run_dir(spark, "test-tokens")
    write_tokens(docs, path, definition)
    rows = {r.doc_id: r for r in read_tokens(spark, path).collect()}
    start = 0
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = library.encode(r.text or "").ids + [2]
        assert (rows[r.doc_id].start, list(rows[r.doc_id].token_ids)) == (start, ids)
        start += len(ids)
    write_tokens(docs.limit(0), path + "-empty", definition)
    assert read_tokens(spark, path + "-empty").count() == 0


def test_documents(spark, odd_dir, library):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd_dir, "documents").collect()}
    ids = {i: e.ids for i, e in zip(texts, library.encode_batch(list(texts.values()), add_special_tokens=False))}
    assert {r.doc_id: r.n_tokens for r in token_digests(spark, odd_dir).collect()} == {i: len(x) for i, x in ids.items()}
    start = 0
    for r in sorted(token_file_checksums(spark, odd_dir).collect(), key=lambda r: r.doc_id):
        expected = ids[r.doc_id] + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)
