"""Pipeline stages on a small corpus made up for the test."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    good = lambda i: " ".join(f"{a}{i}{b}ing" for a in "the of and in" .split() for b in "abcdefgh") + "."
    passage = " ".join(f"quest{i}" for i in range(20))
    rows = [(i, good(i), "en", "src1", 10) for i in range(40)]
    rows += [(50, good(3), "en", "src1", 10), (51, f"{good(70)} {passage}", "en", "src2", 10), (52, None, None, None, None),
             (53, good(80) + " write to jo.doe@mail.example.com", "en", "src0", 10)]
    rows += [(100 + i, "BUY!! NOW!! $$$ " * (9 + i), "en", "src1", 10) for i in range(20)]
    root = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 100), 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns
        out.write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[0] - {52} == {*range(40), 50, 51, 53}
    assert kept[1] == kept[0] - {50} and kept[2] == kept[3] == kept[1] - {51}
    assert "jo.doe" not in docs.where("doc_id = 53").first()["text"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r["doc_id"] for r in packed.collect()} == kept[3]
