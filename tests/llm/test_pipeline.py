import os

import corpus_pipeline
from holdfast.llm.queries import personal_data, table


def test_stages_pass_documents_on(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    sizes = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        sizes[name] = docs.select("doc_id").distinct().count()
    total = table(spark, small_dir, "documents").count()
    assert total > sizes["quality classifier"] > sizes["near-duplicates"] >= sizes["decontamination"] > 0.5 * total
    assert sizes["source mixture"] == sizes["decontamination"]
    found = corpus_pipeline.run(spark, small_dir)
    assert found.select("doc_id").distinct().count() == sizes["source mixture"]
    last = found.orderBy("start").tail(1)[0]
    assert last.start + last.n_tokens == found.agg({"n_tokens": "sum"}).first()[0]


def test_personal_data_of_a_folder(spark, odd_dir):
    found = personal_data(spark, odd_dir)
    assert found.count() == table(spark, odd_dir, "documents").count()
    assert os.path.isdir(odd_dir) and found.where("n_email + n_phone > 0").count() > 0
