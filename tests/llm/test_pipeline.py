"""Stages of the corpus pipeline on made-up rows with repeated and missing ids."""

import corpus_pipeline


def text(word):
    return " ".join(f"{word}{i}" for i in range(60))


def rows(df):
    return sorted((r.doc_id or 0, (r.text or "")[:2]) for r in df.collect())


def test_rows_with_shared_or_missing_ids_are_told_apart(spark, scratch):
    docs = spark.createDataFrame(
        [(1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("d")),
         (None, text("d")), (None, text("a")), (4, None), (5, text("e"))], "doc_id long, text string")
    one = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert rows(one) == [(0, "d0"), (1, "a0"), (2, "b0"), (3, "c0"), (4, ""), (5, "e0")]
    spark.createDataFrame([("i", text("a"))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert rows(clean) == [(0, "d0"), (0, "d0"), (2, "b0"), (3, "c0"), (3, "c0"), (4, ""), (5, "e0")]


def test_stages_keep_columns_with_names_of_their_own(spark, scratch):
    extra = ["score", "row_key", "removed", "n_removed", "others", "node"]
    made_up = [(i, text(w), *[f"{i}{c}" for c in extra]) for i, w in enumerate("abc")] + [(3, f"own words\n{text('a')}", *extra), (4, None, *extra)]
    docs = spark.createDataFrame(made_up, ["doc_id", "text", *extra])
    spark.createDataFrame([("i", text("b"))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for stage, left in ((corpus_pipeline.good_documents, [0, 1, 2, 3, 4]), (corpus_pipeline.without_repeated_passages, [0, 1, 2, 3, 4]),
                        (corpus_pipeline.without_benchmarks, [0, 2, 3, 4]), (corpus_pipeline.one_of_each_group, [0, 1, 2, 4])):
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns
        kept = {r.doc_id: tuple(r) for r in found.collect()}
        assert sorted(kept) == left
        assert all(kept[i][2:] == made_up[i][2:] for i in left)
    cut = corpus_pipeline.without_repeated_passages(spark, docs, scratch).where("doc_id = 3").first()
    assert cut.text == "own words\n"


def test_bad_documents_go_and_good_ones_stay(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = corpus_pipeline.good_documents(spark, docs, base).select("doc_id")
    labels = spark.read.parquet(f"{base}/labels.parquet").join(docs.select("doc_id"), "doc_id")
    good, bad = (labels.where(f"quality = {q}") for q in (1, 0))
    assert good.join(kept, "doc_id").count() >= 0.97 * good.count()
    assert bad.join(kept, "doc_id").count() <= 0.05 * bad.count()
