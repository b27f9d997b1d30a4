"""Stages of the corpus pipeline on rows with missing and repeated ids, made up for the tests."""

import random

import corpus_pipeline

RNG = random.Random(5)


def prose(n):
    return " ".join("".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(3, 9))) for _ in range(n))


def test_rows_with_missing_or_repeated_ids_are_removed(spark, tmp_dir):
    copied, other, item = prose(60), prose(60), prose(30)
    rows = [(3, copied), (3, copied), (None, copied), (7, copied), (None, other), (None, other), (9, prose(50)), (9, prose(50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, tmp_dir).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(3, copied), (0, other), *rows[6:]])

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    rows = [(None, f"{prose(40)} {item} {prose(40)}"), (9, f"{item} {prose(40)}"), (9, copied), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, tmp_dir).collect()
    assert sorted(r["text"] for r in kept) == sorted([copied, other])


def test_all_stages_on_rows_with_columns_of_any_name(spark, tmp_dir):
    copied, item, secret = prose(60), prose(30), "ab12" * 8
    texts = [copied, copied, None, "", prose(3), f"{prose(40)} {item}", f"{prose(40)} secret: {secret}", *[prose(70) for _ in range(20)]]
    clashing = "_row, ids, decoded, Exact, fingerprint, component_id, label, n_words, ratio, kept, passage".split(", ")
    rows = [(i, t, "en", "web", len(t or ""), *["x"] * len(clashing)) for i, t in enumerate(texts)]
    columns = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *[f"{c} string" for c in clashing]])
    spark.createDataFrame(rows, columns).repartition(2).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(len(rows))], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")

    done = corpus_pipeline.run(spark, tmp_dir)
    assert set(done.columns) == set(columns.replace(" long", "").replace(" string", "").split(", ")) - {"Exact"} | {"n_tokens", "exact"}
    found = {r["doc_id"]: r for r in done.collect()}
    assert found.keys() <= {0, *range(6, len(rows))} and len(found) >= 18
    assert all(r["exact"] and len(r["ids"]) == 4 * r["n_tokens"] and r["_row"] == r["decoded"] == "x" for r in found.values())
    assert not any(secret in r["text"] for r in found.values())
