import random
import re

from boardlake.llm.repeated_passages import COVER, PERIOD, RUN_WORDS, remove_repeated_passages
from boardlake.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs):
    """Every run of every document, compared one by one."""
    words = [(i, WORD.findall(t or "")) for i, t in docs]
    least = {}
    for i, w in words:
        for k in range(len(w) - RUN_WORDS + 1):
            run = tuple(w[k:k + RUN_WORDS])
            least[run] = min(i, least.get(run, i))
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - RUN_WORDS + 1) if least[tuple(w[k:k + RUN_WORDS])] < i for j in range(k, k + RUN_WORDS)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


def found(spark, docs):
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, places string")
    return sorted(tuple(r) for r in remove_repeated_passages(frame).collect())


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_planted_passages(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé ö😀"[:5]) for _ in range(5))
    make = lambda n: [word() for _ in range(n)]
    passage, long = make(50), make(400)
    docs = [(9, " ".join(long)), (3, " ".join(long)), (3, " ".join(make(60))), (1, None), (2, ""), (8, " \t\n ")]
    for i in range(10, 60):
        cut = passage[:49] if i % 5 == 0 else passage
        docs.append((i, rng.choice(" \n\t").join(make(rng.randrange(40)) + cut + make(rng.randrange(40)))))
    docs += [(100 + i, " ".join(long[k:k + 49 + i % 4] + make(3))) for i, k in enumerate(range(0, 300, 7))]
    docs += [(200, "same " * 300), (201, "same " * 51), (202, "same " * 49)]
    assert found(spark, docs) == expected(docs)


def test_ids_may_be_missing_or_repeated(spark):
    text = " ".join(f"w{i}" for i in range(70))
    assert found(spark, []) == []
    rows = remove_repeated_passages(spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("5", 0), ("5", 0), ("None", 70)]


def test_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").select("doc_id", "text")
    assert sorted(tuple(r) for r in remove_repeated_passages(docs).collect()) == expected([tuple(r) for r in docs.collect()])
