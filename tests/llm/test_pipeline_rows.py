"""Filters of the corpus pipeline judge single rows."""

import corpus_pipeline


def test_rows_without_id_and_with_a_shared_one(spark, scratch):
    """The texts are made up: a benchmark passage, a clean text, and copies."""
    passage = " ".join(f"item{i}" for i in range(20))
    clean = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.mode("overwrite").parquet(f"{scratch}/rows/benchmark.parquet")
    docs = spark.createDataFrame([(None, passage, 1), (5, passage, 2), (5, clean, 3), (5, clean, 4), (None, clean, 5), (None, None, 6)], "doc_id long, text string, number int")
    left = corpus_pipeline.drop_contaminated(spark, docs, f"{scratch}/rows")
    assert left.schema == docs.schema
    assert sorted(r.number for r in left.collect()) == [3, 4, 5, 6]
    single = corpus_pipeline.drop_near_duplicates(spark, docs, f"{scratch}/rows").collect()
    assert sorted((r.text or "")[:4] for r in single) == ["", "item", "word"]
    for stage in (corpus_pipeline.drop_contaminated, corpus_pipeline.drop_near_duplicates):
        assert stage(spark, docs.limit(0), f"{scratch}/rows").collect() == []


def test_documents_in_files_are_not_stored_again(spark, scratch, monkeypatch):
    spark.range(40).selectExpr("id % 7 AS doc_id", "CAST(id AS STRING) AS text").repartition(4).write.parquet(f"{scratch}/numbered")
    docs, stored = spark.read.parquet(f"{scratch}/numbered"), []
    store = corpus_pipeline.Workspace.store
    monkeypatch.setattr(corpus_pipeline.Workspace, "store", lambda space, frame, name: stored.append(frame.columns) or store(space, frame, name))
    left = corpus_pipeline.without(docs, lambda rows: rows.where("text < '2'"))
    assert sorted(r.text for r in left.collect()) == sorted(str(i) for i in range(40) if str(i) >= "2")
    assert stored == [["number"]]
    assert corpus_pipeline.numbered(docs).select("number").distinct().count() == 40
