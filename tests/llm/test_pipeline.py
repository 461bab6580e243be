"""The stages of the corpus pipeline on made-up documents with columns of their own and repeated ids."""

import corpus_pipeline
from shoplake.llm import mixing
from shoplake.llm.queries import KEY_SETTING, pseudonym_key
from tests.llm.test_corpus import prose

EXTRA = ["private_kinds", "_new_text", "items", "_items", "_own_items", "_copies", "_copy", "row_key", "_row_key", "_content", "item"]


def folder_of(spark, tmp_path, rows) -> str:
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    docs = spark.createDataFrame([(*r, "en", f"s{n % 2}", len(r[1] or ""), *EXTRA) for n, r in enumerate(rows)], schema)
    labels = spark.createDataFrame([(n, int(n % 5 > 0), 0) for n in range(len(rows))], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, prose(77, 30))], "item_id long, text string")
    for name, df in (("documents", docs), ("labels", labels), ("benchmark", items)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_stages_keep_different_texts_and_other_columns(spark, tmp_path):
    near = prose(500, 200)
    texts = [(2, near + " x"), (2, prose(2, 90)), (3, prose(3, 90)), (3, prose(4, 90)), (3, prose(4, 90)), (1, near), (7, f"{prose(5, 80)} {prose(77, 30)}"),
             (8, f"{prose(6, 80)} card 4111 1111 1111 1111"), (None, prose(9, 90)), (None, prose(9, 90)), (11, None)]
    folder = folder_of(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    distinct = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in distinct.collect()) == sorted((i or 0, t or "") for i, t in [*texts[1:4], *texts[5:]])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, distinct, folder)
    assert {r["doc_id"] for r in clean.collect()} == {None, 1, 2, 3, 8, 11}
    private = corpus_pipeline.replace_private_data(spark, clean, folder)
    assert "4111 1111 1111 1111" not in private.where("doc_id = 8").first()["text"]
    for stage in (distinct, clean, private, mixing.mix_sources(private), corpus_pipeline.run(spark, folder)):
        assert stage.columns == docs.columns
        assert all(r[c] == c for r in stage.collect() for c in EXTRA)


def test_key_is_drawn_once_unless_it_is_set(spark):
    assert pseudonym_key(spark) == pseudonym_key(spark) and len(pseudonym_key(spark)) == 64
    spark.conf.set(KEY_SETTING, "a key for this test")
    assert pseudonym_key(spark) == b"a key for this test"
    spark.conf.unset(KEY_SETTING)
