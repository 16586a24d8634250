"""Matches against the products of all pairs."""

import random
from math import floor, inf, nan

import pytest
from pyspark.sql import functions as F

from boardlake.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>"


def all_pairs(rows, most):
    whole = [(i, [floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and abs(x) < inf for x in v)]
    out = []
    for i, query in whole:
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), j) for j, v in whole if j != i)
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:most], 1)]
    return sorted(out)


def matches(spark, rows, most=20):
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(0) for c in ("score", "tree", "is_query", "vector")})
    return sorted(map(tuple, vector_search.best_matches(vectors, F.col("vec_id") % 20 == 0, most).collect()))


@pytest.mark.parametrize("size", [1.0, 1e6, 2.0**22])
def test_equals_all_pairs_in_clusters_with_many_copies(spark, size):
    rnd = random.Random(11)
    centres = [[rnd.gauss(0, size) for _ in range(6)] for _ in range(9)]
    # A third of all rows is one vector.
    rows = [(i, centres[0] if i % 3 == 0 else [x + rnd.gauss(0, size / 9) for x in rnd.choice(centres)]) for i in range(3000)]
    assert matches(spark, rows) == all_pairs(rows, 20)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [3.0]), (6, [1.0, 2.0]), (None, [9.0, 9.0]), (7, [-0.001, 0.0]), (20, []), (8, [1.0, 2.0])]
    assert matches(spark, rows) == all_pairs(rows, 20)


def test_few_or_no_rows(spark):
    assert matches(spark, []) == [] and matches(spark, [(20, [1.0])]) == [] and matches(spark, [(1, [1.0]), (2, [1.0])]) == []
    assert matches(spark, [(20, [1.0]), (3, [0.5]), (2, [0.5])], 1) == [(20, 1, 2, 64 * 32)]
