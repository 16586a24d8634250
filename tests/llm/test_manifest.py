"""Manifests against trees that are built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from boardlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def tree(digests, arity):
    """The root, and for each leaf the siblings to the left and right on every level."""
    paths, below = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), arity)
        for k in runs:
            run = digests[k:k + arity]
            for slot in range(len(run)):
                for i in below[k + slot]:
                    paths[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        digests, below = [sha(*digests[k:k + arity]) for k in runs], [sum(below[k:k + arity], []) for k in runs]
    return digests[0], paths


def expected(rows, arity):
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    by_source, subroots = {}, []
    for source in sources:
        members = sorted((row for row in rows if row[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, paths = tree([leaf(row) for row in members], arity)
        by_source[source] = members, paths
        subroots.append(subroot)
    root, above = tree(subroots, arity)
    return sorted((leaf(row), subroots[k], root, tuple(path + above[k]))
                  for k, source in enumerate(sources) for row, path in zip(*by_source[source]))


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_proofs_equal_trees_built_by_hand(spark, arity):
    # Made-up rows: sources of 1, 2, 9, 10 and 28 documents, one of them null, one empty.
    sizes = {None: 2, "": 1, "ä": 9, "z": 10, "big": 28}
    rows = [(100 * k + i, source, "en", i, f"text {i}\n") for k, (source, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.dataset_proofs(docs, arity=arity).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(tuple(p) for p in r.path)) for r in got) == expected(rows, arity)


def test_nulls_repeated_rows_and_clashing_names(spark):
    rows = [(1, "a", None, None, None), (1, "a", None, None, None), (None, "a", "en", 3, "x"), (None, "a", "en", 3, "y"), (2, None, "de", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("other") for c in ("tree", "digest", "at", "leaf", "path", "received_leaf")})
    got = manifest.verified_copies(docs).collect()
    assert len(got) == 5 and all(r.verified and r.folded_root == r.root for r in got)
    assert sorted(r.leaf for r in got) == sorted(map(leaf, rows))


def test_only_changed_copies_fail(spark):
    docs = spark.createDataFrame([(k, "a", "en", 5, "two\nlines" if k % 3 else "one line") for k in range(20)], SCHEMA)
    got = manifest.verified_copies(docs, text=F.translate("text", "\n", "")).collect()
    assert {r.doc_id for r in got if not r.verified} == {k for k in range(20) if k % 3}


def test_single_and_no_documents(spark):
    one = manifest.verified_copies(spark.createDataFrame([(7, "a", "en", 1, "x")], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == sha("")
    assert manifest.verified_copies(spark.createDataFrame([], SCHEMA)).count() == 0
