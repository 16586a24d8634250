import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boardlake.llm.byte_pairs import TextEncoder, Vocabulary
from boardlake.llm.mixing import LEVELS, MAX_EPOCHS, WEIGHTS, mix, mixed, mixture, share_budget
from boardlake.llm.tokens import vocabulary_definition
from boardlake.sources.tables import read_table


def words():
    """One token for each word, where the vocabulary doesn't matter."""
    return F.size(F.filter(F.split(F.coalesce("text", F.lit("")), " "), lambda w: w != "")).cast("long")


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 30), ("b", "y", 20), ("c", "z", 5000)], "top string, name string, tokens long")
    rows = share_budget(leaves, ["top", "name"], {"top": {"a": 2.0}}, F.lit(800.0), 1).collect()
    # b can't use its 200: a and c share what is left by 2 to 1. Within a, y makes up for x.
    assert {(r.top, r.name): pytest.approx(r.budget) for r in rows} == {("a", "x"): 10, ("a", "y"): 490, ("b", "x"): 30, ("b", "y"): 20, ("c", "z"): 250}


def test_passes_and_prefix(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "hot" if i % 3 else "rare", 1) for i in range(300)] + [(None, None, "hot", 1), (900, "", "rare", 1)],
                                 "doc_id long, text string, source string, copies int")
    options = dict(tokens=words(), tree={"source": F.col("source")}, weights={"source": {"rare": 3.0, "hot": 1.0}}, budget_share=1.0, max_epochs=2)
    rows = mix(docs, **options).collect()
    used = defaultdict(list)
    for r in rows:
        used[r.source].append(r.copies if r.tokens else None)
    assert len(rows) == 302
    assert sorted(x for x in used["rare"] if x is not None) == [2] * 100
    assert sorted(x for x in used["hot"] if x is not None) == [0] * 100 + [1] * 100
    taken = mixed(docs, **options)
    assert taken.columns == docs.columns and taken.count() == 300
    again = mix(docs.repartition(7), **options).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}
    assert {(r.doc_id, r.copies) for r in rows} != {(r.doc_id, r.copies) for r in mix(docs, seed=1, **options).collect()}


def test_budget_that_lets_all_reach_their_weight(spark):
    docs = spark.createDataFrame([(i, "w", "a" if i < 30 else "b") for i in range(200)], "doc_id long, text string, source string")
    rows = mix(docs, tokens=words(), tree={"source": F.col("source")}, weights={"source": {"a": 1.0, "b": 2.0}}, budget_share=None, max_epochs=1).collect()
    assert [sum(r.copies for r in rows if r.source == s) for s in "ab"] == [30, 60]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert mix(docs, tokens=words()).count() == mixed(docs, tokens=words()).count() == mixed(docs, tokens=words(), budget_share=None).count() == 0


def plain_budgets(leaves, budget, depth=0):
    """Share a budget by giving to all siblings by weight, again and again, until it is used or all are full."""
    if depth == len(LEVELS):
        return {next(iter(leaves)): budget}
    nodes = defaultdict(dict)
    for path, n in leaves.items():
        nodes[path[depth]][path] = n
    room = {k: MAX_EPOCHS * sum(v.values()) for k, v in nodes.items()}
    weight = {k: WEIGHTS.get(LEVELS[depth], {}).get(k, 1.0) for k in nodes}
    given = dict.fromkeys(nodes, 0.0)
    while budget > 1e-6 and (open_ := [k for k in nodes if room[k] - given[k] > 1e-6]):
        part, total = budget, sum(weight[k] for k in open_)
        for k in open_:
            more = min(part * weight[k] / total, room[k] - given[k])
            given[k] += more
            budget -= more
    return {path: n for k, v in nodes.items() for path, n in plain_budgets(v, given[k], depth + 1).items()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_documents_fill_their_budgets(spark, request, name):
    folder = request.getfixturevalue(name)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    rows = mixture(spark, folder).collect()
    _, offsets = TextEncoder(Vocabulary(vocabulary_definition())).encode(list(texts.values()))
    counts = dict(zip(texts, (offsets[1:] - offsets[:-1]).tolist()))
    assert {r.doc_id: r.tokens for r in rows} == counts and len(rows) == len(texts)
    leaves, used, longest, copies = Counter(), Counter(), Counter(), defaultdict(set)
    for r in rows:
        path = tuple(r[level] for level in LEVELS)
        leaves[path] += r.tokens
        used[path] += r.tokens * r.copies
        longest[path] = max(longest[path], r.tokens)
        if r.tokens:
            copies[path].add(r.copies)
    for path, budget in plain_budgets(leaves, 0.6 * sum(counts.values())).items():
        assert budget - 1e-3 <= used[path] <= budget + longest[path]
        assert max(copies[path], default=0) - min(copies[path], default=0) <= 1
