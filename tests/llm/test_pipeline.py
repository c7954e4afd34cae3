import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    packed = corpus_pipeline.run(spark, small)
    assert {row["doc_id"] for row in packed.select("doc_id").distinct().collect()} == {row["doc_id"] for row in docs.collect()}
