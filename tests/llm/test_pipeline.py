"""Stages of the corpus pipeline on rows that its tables seldom hold. All texts here are made up for the tests."""

import random

import corpus_pipeline

WORDS = "river stone lamp green table window music paper garden bridge silver winter motor candle letter".split()


def sentence(seed: int, n: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_near_dedup_judges_each_text_of_a_shared_id(spark):
    rows = [(3, sentence(1)), (7, sentence(1)), (7, sentence(2)), (1, sentence(3)), (1, sentence(4)), (1, sentence(4)), (9, sentence(4)),
            (10, sentence(5)), (None, sentence(5))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, sentence(1)), (7, sentence(2)), (1, sentence(3)), (1, sentence(4)), (10, sentence(5)), (None, sentence(5))], key=str)


def test_leaks_without_an_id_are_rejected(spark, tmp_path):
    spark.createDataFrame([(1, sentence(100))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = f"{sentence(6)} {sentence(100)} {sentence(7)}"
    rows = [(None, leak), (1, leak), (2, leak), (2, sentence(8)), (None, sentence(9)), (None, None), (3, "")]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[3:], key=str)


def test_columns_of_any_name_come_through_every_stage(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = ["score", "_id", "fingerprint", "_text", "_row", "n_lines", "code", "others", "component"]
    whole = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"concat('{n}', doc_id) as `{n}`" for n in names])
    docs = whole
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == whole.columns
    rows = docs.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
    assert all(r.n_chars == len(r.text or "") for r in rows)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == len(rows)
