import pyarrow as pa

import corpus_pipeline
from equimetrics.llm import jobs


def test_stages_keep_columns_and_remove_what_they_should(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.staged(stage(spark, docs, small), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() < before, name
        before = docs.count()
    texts = {r.text for r in docs.select("text").collect()}
    mixed = corpus_pipeline.STAGES[3][1](spark, docs, small)
    assert mixed.columns == columns
    assert {r.text for r in mixed.select("text").collect()} <= texts
    encoded = corpus_pipeline.run(spark, small)
    assert encoded.where("n_tokens > 0").count() > 0
    assert {r.doc_id for r in encoded.select("doc_id").collect()} <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_an_empty_corpus_gives_an_empty_mix(spark, tmp_path, small):
    spark.read.parquet(f"{small}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_leave_no_caches_in_python_workers(spark, small):
    corpus_pipeline.run(spark, small)

    def cached(batches):
        from equimetrics.llm import bpe, near_dedup

        codec = bpe.load_codec(bpe._read(jobs.vocabulary("word_bpe_49k.json"))) if bpe.load_codec.cache_info().currsize else None
        sizes = [len(near_dedup._word_hashes())] + ([len(codec.latin_words), len(codec.chunks), len(codec.automaton.transitions)] if codec else [])
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"entries": [sum(sizes)]})

    rows = spark.range(0, 64, 1, 16).mapInArrow(cached, "entries long").collect()
    assert rows and not any(r.entries for r in rows)
