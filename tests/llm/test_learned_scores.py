"""The insults and threats here are made up for the tests."""

import random
import re
from collections import Counter

from boardlake.llm.quality import judge, quality_verdicts
from boardlake.llm.toxicity import CONTEXTS, Grammar, fit, read_clause, score, toxicity_scores
from boardlake.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words, seen, repeated = WORD.findall(text), set(), 0
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_quality_measures_match_plain_counting(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd_dir, "documents").collect()}
    for r in quality_verdicts(spark, odd_dir).collect():
        expected = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_quality_rules_on_held_out_documents(spark):
    rng = random.Random(3)
    text = lambda mark: " ".join(f"w{rng.randrange(10**6)}{mark if rng.random() < 0.3 else ''}" for _ in range(80))
    docs = spark.createDataFrame([(i, text("##" if i % 4 == 0 else ""), "x") for i in range(400)] + [(None, None, "x"), (500, "a b a b a b\na b\n" * 30, "x")], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(7, None), (None, 0)], "doc_id long, quality int")
    verdicts = judge(docs, labels).collect()
    assert {r.doc_id for r in verdicts if r.kept} == {i for i in range(400) if i % 4}
    assert judge(docs.limit(0), labels).count() == 0
    assert {r.doc_id for r in judge(docs, labels.limit(0)).collect() if r.kept} == set(range(400))


def test_clauses_keep_their_context():
    weigh = lambda word: 3.0 if word == "grobnik" else 0.0
    where = lambda clause: [CONTEXTS[i] for i in read_clause(clause, weigh).nonzero()[0]]
    assert where("what a grobnik") == [(0, 0, 0)]
    assert where("you grobnik") == [(1, 0, 0)]
    assert where("it was not a grobnik") == [(0, 1, 0)]
    assert where("not the best of all days grobnik") == [(0, 0, 0)]
    assert where("he said grobnik") == [(1, 0, 1)]
    assert where("you are not a grobnik") == [(1, 1, 0)]
    assert where("we kill you") == [("threat", 0, 0)] and where("we kill time") == []
    assert where("we will not kill you") == [("threat", 1, 0)]
    assert where("he said we kill you") == [("threat", 0, 1)]
    assert where("not kill but rather hurt you") == [("threat", 0, 0)]
    assert where("kill you grobnik") == [(1, 0, 0), ("threat", 0, 0)]
    found = Grammar({"grob*": 2.0}).read("Agrobnik. A GROBNIK, not here: grobling! " + "filler " * 1000 + "ungrob")
    assert found[CONTEXTS.index((0, 0, 0))] == 4.0 and found.sum() == 4.0


def test_denied_and_reported_threats_count_less(spark):
    texts = ["we kill you", "he said we kill you", "we will not kill you", "we meet you"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score(docs, fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))).collect()}
    assert found[0] > found[1] > found[2] > found[3]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    insults = [f"{a}{b}" for a in ("grob", "zwil", "plon") for b in ("nik", "tor", "sen")]
    def text(toxic):
        words = [f"w{''.join(rng.choices('aeioulmn', k=4))}" for _ in range(60)]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), rng.choice(insults))
        return " ".join(words)
    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(800)] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score(docs, fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(600, 800))
    assert scores[None] == scores[900] == min(scores.values()) < 0.3
    assert all(r.score < 0.3 for r in score(docs, fit(docs, labels.limit(0))).collect())
    assert score(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_documents(spark, data_root):
    rows = {r.doc_id: r for r in toxicity_scores(spark, f"{data_root}/sf0.1").collect()}
    labels = read_table(spark, f"{data_root}/sf0.1", "labels").collect()
    held = [(rows[r.doc_id].predicted, r.toxic) for r in labels if rows[r.doc_id].held_out]
    right = sum(p == t == 1 for p, t in held)
    assert right > 0.75 * sum(t == 1 for _, t in held) and right > 0.9 * sum(p for p, _ in held)
