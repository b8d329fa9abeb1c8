from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, documents, prose, scratch_dir):
    item = prose(20, 77, 500)
    rows = [(i, prose(60, i, 900), "en", f"s{i % 3}") for i in range(40)]
    rows += [(50, rows[0][1], "en", "s1"), (51, f"{prose(50, 99)} {item}", "en", "s0"), (52, "123", None, "s0"), (53, None, None, None)]
    documents(rows).withColumn("n_chars", F.length("text")).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.columns == ["doc_id", "text", "lang", "source", "size", "n_chars", "shard", "slot"]
    kept = {r.doc_id for r in result.collect()}
    assert kept and not kept & {50, 51, 52, 53}
