"""The cleaning pipeline end to end over the smallest tables."""

import os

import corpus_pipeline


def words(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def test_rows_with_equal_or_missing_ids(spark):
    near = words("d") + " end"
    rows = [(1, words("a")), (1, words("a")),  # delivered twice
            (2, words("b")), (None, words("b")), (None, words("b")),  # copies without an id
            (3, words("c")), (3, near), (4, words("d")), (0, words("d")),  # one id, two texts, one of them a near copy
            (5, " \n "), (5, " \n "), (6, ""), (7, ""), (8, None)]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in rows], "doc_id long, text string, n_chars long").repartition(3)
    expected = [(0, words("d")), (1, words("a")), (2, words("b")), (3, words("c")), (5, " \n "), (6, ""), (7, ""), (8, None)]
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.distinct_passages):
        docs = corpus_pipeline.save(stage(spark, docs, ""), "stage")
        assert docs.columns == ["doc_id", "text", "n_chars"]
        assert sorted((r.doc_id, r.text) for r in docs.collect()) == expected


def test_pipeline(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.save(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and 0 < docs.count() <= n, name
        n = docs.count()
    size = docs.selectExpr("sum(octet_length(text))").first()[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.selectExpr("sum(length)").first()[0] == size
