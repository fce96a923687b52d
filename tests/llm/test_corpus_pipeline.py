"""The corpus stages on a small table with one made-up case for each decision."""

import struct

import corpus_pipeline

QUESTION = "which of the following planets is the closest one to the sun at any time of the year"
WORDS = ["stone", "cloud", "bread", "glass", "wheel", "grass", "salt", "paper", "lamp", "coat", "drum", "leaf"]


def story(i):
    """A clean text unlike that of any other number."""
    return " ".join(f"{WORDS[(i * 7 + j * j) % 12]}{WORDS[(i + j * 5) % 12]}{i % 17}" for j in range(40))


def test_each_stage_takes_effect(spark, tmp_path):
    rows = [(i, story(i)) for i in range(60)]
    rows += [(i, story(i) + " blorgface " * 3) for i in range(100, 130)]  # "blorgface" stands in for abuse
    rows += [(200, story(1)), (201, f"{story(300)} {QUESTION} {story(301)}"), (202, story(400) + " mail a@example.com"), (203, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'s' AS source", "length(text) AS n_chars")
    documents.selectExpr("doc_id", "text", "lang", "source", "bigint(n_chars) AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(100 <= i < 130)) for i, _ in rows], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(out) == [*range(60), 202, 203]
    assert out[202].text.endswith("mail [email]")
    assert out[203].n_tokens == 0
    assert len(struct.unpack(f"<{out[5].n_tokens}I", out[5].token_ids)) == out[5].n_tokens


def test_repeated_ids_and_missing_labels(spark, tmp_path):
    question = f"{story(300)} {QUESTION}"
    rows = [(1, story(1)), (5, story(1)), (5, story(2)), (6, story(3)), (6, story(3)), (7, question), (7, story(4)), (8, None), (8, None), (None, story(5)), (9, "x " * 300_000)]
    documents = spark.createDataFrame([(i, t, "en", "s", 0, "extra") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, fingerprint string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
    found = sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, story(1)), (5, story(2)), (6, story(3)), (7, story(4)), (8, None), (0, story(5)), (9, "x " * 300_000)], key=str)
