from boardlake.sources.tables import read_table
from corpus_pipeline import STAGES, run


def test_stages_keep_the_columns(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, odd_dir).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() < docs.count(), name
        docs = kept
    assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_run(spark, odd_dir):
    rows = run(spark, odd_dir)
    assert rows.columns == ["doc_id", "lang", "source", "token_ids"]
    assert rows.select("doc_id").distinct().count() == rows.count() > 100
