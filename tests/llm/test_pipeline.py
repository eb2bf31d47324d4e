from __future__ import annotations

from collections import Counter

import corpus_pipeline
from sluice.sinks.work import stored


def test_stages_keep_the_columns_and_drop_near_copies(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == first.columns and 0 < docs.count() <= before
    assert docs.count() == docs.select("doc_id").distinct().count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_by_their_text(spark, data_root):
    folder = f"{data_root}/sf0.001"
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcd")
    docs = spark.createDataFrame([(1, a), (None, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (4, None), (None, item), (5, item + " end"), (5, b + " b")], "doc_id long, text string")
    left = stored(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder), "left")
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (2, b), (3, c), (None, d), (4, None), (5, item + " end")])
    mixed = spark.createDataFrame([(None, item), (5, item), (5, b), (None, d)], "doc_id long, text string")
    assert set(map(tuple, corpus_pipeline.drop_contaminated(spark, mixed, folder).collect())) == {(5, b), (None, d)}


def test_different_documents_all_stay(spark, data_root):
    docs = spark.range(400).selectExpr("id doc_id", "array_join(transform(sequence(1, 40), i -> concat('w', id, 'x', i)), ' ') text")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, f"{data_root}/sf0.001")
    assert sorted(r.doc_id for r in left.collect()) == list(range(400))


def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars").selectExpr("*", "doc_id row_key", "'s' score", "2L removed", "'q' quality_score", "3 class", "4 component_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = stored(stage(spark, docs, folder), name)
        odd = docs.selectExpr("row_key = doc_id and score = 's' and removed = 2 and quality_score = 'q' and class = 3 and component_id = 4 same").groupBy("same").count().collect()
        assert [r.same for r in odd] == [True]
    assert corpus_pipeline.pack(spark, docs.limit(0), folder).count() == 0
