"""The stages in a row over the smallest tables and over odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.sources.tables import read_table


def test_stages_on_odd_rows(spark, odd_dir, tmp_path):
    docs = read_table(spark, odd_dir, "documents")
    before = docs.count()
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, odd_dir).write.parquet(f"{tmp_path}/{i}")
        after = spark.read.parquet(f"{tmp_path}/{i}")
        assert after.schema == docs.schema or after.columns == docs.columns
        assert 0.5 * before < after.count() <= before
        docs = after
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0


def test_extra_columns_stay(spark, odd_dir):
    extra = {"n_words": 777, "kept": 5, "n_hit": 6, "item_ids": 7, "n_lines": 8, "class_id": 9, "rest": 10, "copy": 11}
    docs = read_table(spark, odd_dir, "documents").withColumns({name: F.lit(value) for name, value in extra.items()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_dir)
        assert left.columns == docs.columns
        assert [r.asDict() for r in left.select(*extra).distinct().collect()] == [extra]


def test_near_duplicates_are_told_apart_by_row(spark):
    # Made-up texts: 1 and 2 are copies, id 2 is reused for another text, and two rows have no id.
    first, second, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("red", "blue", "green"))
    docs = spark.createDataFrame([(1, first), (2, first), (2, second), (None, second), (None, third), (None, third)],
                                 "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, third), (1, first), (2, second)]
