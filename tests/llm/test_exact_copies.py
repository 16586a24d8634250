from collections import defaultdict

from pyspark.sql import functions as F

from boardlake.llm.exact_copies import copy_groups, exact_copy_groups, without_copies
from boardlake.sources.tables import read_table

ROWS = [(1, "a", "x"), (2, "a", "y"), (3, "b", "x"), (4, None, "x"), (5, "", "z"), (6, "a ", "x"), (6, "a ", "x"), (None, "b", "q"), (None, "c", "q"), (None, "c", "q")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, digest string")


def test_small_groups(spark):
    expected = {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 2, True), (None, 3, 2, False), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 2, True), (None, None, 2, True)}
    for digest in (lambda t: F.sha2(t, 256), lambda t: F.lit("same")):
        rows = copy_groups(frame(spark, ROWS), digest).collect()
        assert len(rows) == len(expected)
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == expected


def test_kept_rows_are_whole(spark):
    rows = without_copies(frame(spark, ROWS), lambda t: F.length(t)).collect()
    assert sorted((str(r.doc_id), r.text, r.digest) for r in rows) == [("2", "a", "y"), ("3", "b", "x"), ("5", "", "z"), ("6", "a ", "x"), ("None", "c", "q")]


def test_empty_table(spark):
    assert copy_groups(frame(spark, [])).count() == without_copies(frame(spark, [])).count() == 0


def test_documents(spark, odd_dir):
    groups = defaultdict(list)
    for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect():
        groups[r.text or ""].append(r.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    rows = exact_copy_groups(spark, odd_dir).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == expected
    assert len(rows) == len(expected)
