"""Runs against a search over all periods and positions."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from boardlake.llm import periodic_runs


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rnd):
    """Random words, some stretches of which repeat, between odd separators."""
    words = [rnd.choice("abé")[:1] * rnd.randint(1, rnd.choice([1, 1, 20])) for _ in range(rnd.choice([0, 1, 23, 24, 60, 300]))]
    for _ in range(rnd.randrange(3)):
        if words:
            at, period = rnd.randrange(len(words)), rnd.randint(1, 30)
            for i in range(at + period, min(len(words), at + rnd.randint(2, 8) * period + rnd.randrange(9))):
                words[i] = words[i - period]
    return rnd.choice(["", " \n"]) + rnd.choice([" ", "\n", "\t  "]).join(words) + rnd.choice(["", " "])


def test_runs_and_collapsed_texts_equal_a_full_search(spark):
    rnd = random.Random(3)
    texts = [made_up_text(rnd) for _ in range(300)]
    # Equal neighbours, a null, and words of one letter only.
    texts += [texts[7]] * 3 + [None, "", "x " * 5000, "a b " * 12, "a b " * 11 + "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2).withColumn("runs", F.lit(1))
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.without_repeats(docs).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[doc_id] == (runs, " ".join(w for i, w in enumerate(words) if i not in dropped)), text


def thue_morse(n):
    """Words without any cube, whose halves many hashes can't tell apart."""
    return ["ab"[bin(i).count("1") % 2] for i in range(n)]


def test_summary(spark):
    loop = thue_morse(2048)
    rows = [(1, " ".join("xy" * 15)), (2, " ".join([*"a" * 24, "b", *"cd" * 12])), (3, "no runs"), (4, None), (5, " ".join(thue_morse(30_000))), (6, " ".join(loop * 3))]
    got = {r.doc_id: tuple(r)[1:6] for r in periodic_runs.run_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (1, 0, 30, 2, 15_000), 2: (2, 0, 24, 1, 24_000), 3: (0, *[None] * 4), 4: (0, *[None] * 4), 5: (0, *[None] * 4), 6: (1, 0, 6144, 2048, 3000)}
    digest = periodic_runs.run_summary(spark.createDataFrame(rows[:1], "doc_id long, text string")).first()
    assert digest.runs_sha256 == hashlib.sha256(b"0,30,2\n").hexdigest()
    assert digest.collapsed_sha256 == hashlib.sha256(b"x y").hexdigest()
    assert periodic_runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
