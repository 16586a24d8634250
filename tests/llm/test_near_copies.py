import random
from collections import Counter

import numpy as np
import pyarrow as pa

from boardlake.llm.near_copies import bags, near_copy_classes, signatures, without_near_copies
from boardlake.llm.word_runs import Words


def bag(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    a, b = bag(a), bag(b)
    return (a & b).total() / max(1, (a | b).total())


def edited(rng, words, share):
    return [f"new{rng.random()}" if rng.random() < share else w for w in words]


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(2)
    parts = [[f"w{rng.randrange(10**6)}" for _ in range(12)] for _ in range(8)]
    text = lambda times: " ".join(w for p, n in zip(parts, times) for _ in range(n) for w in p)
    pairs = [(text([1, 2, 3, 4, 5, 6, 7, 8]), text([2, 2, 6, 4, 5, 3, 7, 1])), (text([1] * 8), text([1] * 6)), (text([9] * 8), text([4] * 8))]
    for a, b in pairs:
        agreed = []
        for k in range(40):
            words = Words(pa.array([" ".join(f"{k}{w}" for w in t.split()) for t in (a, b)]))
            x, y = signatures(*bags(words), 2)
            agreed.append((x == y).mean())
        assert abs(np.mean(agreed) - similarity(a, b)) < 0.03


def test_classes_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", "", "one two", "one two", "one  two", "two one", "same words " * 40, "same words " * 41, "same words " * 90]
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 120, 400]))]
        texts += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.05, 0.3)]
    base = [f"hot{i}" for i in range(150)]
    texts += [" ".join(edited(rng, base, 0.012)) for _ in range(60)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = dict(zip(order, texts))
    root = {i: i for i in docs}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in docs:
        for j in docs:
            if i < j and docs[i] and docs[j] and similarity(docs[i], docs[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs.items()], "doc_id long, text string, class_id int")
    rows = near_copy_classes(frame).collect()
    expected = {i: find(i) for i in docs}
    assert {r.doc_id: r.class_id for r in rows} == expected
    assert {r.class_size for r in rows if r.class_id == r.doc_id} == set(Counter(expected.values()).values())
    kept = without_near_copies(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == set(expected.values())


def test_empty_table_and_missing_ids(spark):
    frame = spark.createDataFrame([(None, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert near_copy_classes(frame).count() == near_copy_classes(frame.limit(0)).count() == 0
    assert without_near_copies(frame).count() == 2


def test_every_link_of_a_large_group_counts(spark):
    rng = random.Random(6)
    base = [f"hot{i}" for i in range(150)]
    texts = [" ".join(edited(rng, base, 0.032)) for _ in range(2500)]
    # Each text as a row of occurrences of numbered shingles; none repeats within a text.
    number, held = {}, []
    for t in texts:
        held.append([number.setdefault(s, len(number)) for s in bag(t)])
    often = np.bincount(np.concatenate(held)) > 1
    place = np.cumsum(often) - 1
    rows = np.zeros((len(texts), often.sum()), np.float32)
    for i, h in enumerate(held):
        rows[i, place[[s for s in h if often[s]]]] = 1
    common, size = rows @ rows.T, np.array([len(h) for h in held])
    linked = common >= 0.8 * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(linked, True)
    label = np.arange(len(texts))
    while (label != (least := np.where(linked, label, len(texts)).min(axis=1))).any():
        label = least
    assert 300 < len(set(label)) < 2000
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copy_classes(frame).collect()} == dict(enumerate(label.tolist()))
