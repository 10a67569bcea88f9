import corpus_pipeline
import samples


def test_stages_keep_the_columns_and_do_their_work(spark, texts, tmp_path):
    data = [*texts, texts[5] + " 4111111111111111"]
    labels = [(i, int(i % 5 > 0)) for i in range(0, 40)]
    # Columns named like those that the stages add keep their values.
    samples.table(spark, data, **samples.CLASHING).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    documents = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        before, documents = documents, stage(spark, documents, str(tmp_path)).cache()
        assert documents.count() > 0, name
        if name != "sequence packing":
            assert documents.dtypes == before.dtypes, name
            assert {tuple(r) for r in documents.select(*samples.CLASHING).collect()} == {("x",) * len(samples.CLASHING)}
        if name == "near duplicates":
            kept = [r.text for r in documents.collect()]
            assert kept.count(texts[4]) <= 1
        if name == "personal data":
            assert not documents.where("text LIKE '%4111111111111111%'").count()
    assert documents.where("offset + length > 2048").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == documents.count()


def test_the_mix_keeps_columns_named_like_its_own(spark, texts):
    names = {"size": "x", "source_size": "x", "target": "x", "copies": "x", "column 1": "x"}
    documents = samples.table(spark, texts, **names)
    mixed = corpus_pipeline.mix_sources(spark, documents, "")
    assert mixed.columns == documents.columns
    assert {tuple(r) for r in mixed.select(*map("`{}`".format, names)).collect()} == {("x",) * 5}


def test_empty_table(spark, tmp_path):
    samples.table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_duplicates_go_by_row(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    data = [(5, a), (5, b), (3, b), (7, a), (7, a), (None, c), (None, c), (None, None)]
    documents = spark.createDataFrame(data, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(5, a), (3, b), (None, c), (None, None)} and len(kept) == 4
