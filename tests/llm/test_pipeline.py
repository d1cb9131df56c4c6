"""Stages of the corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

WORDS = ["".join(random.Random(i).choices("abcdefghiklmnoprstuvwz", k=6)) for i in range(2000)]


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


def test_leaks_go_whatever_their_ids(spark, corpus, scratch):
    item = prose(30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    ids = F.when(F.col("doc_id") < 3, None).otherwise(F.lit(7))
    clean = [prose(50), None, prose(40)]
    docs = corpus([f"{prose(9)} {item}", *clean[:2], f"{item} {prose(9)}", clean[2]]).withColumn("doc_id", ids)
    kept = corpus_pipeline.free_of_benchmarks(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "") for r in kept.collect()) == sorted(t or "" for t in clean)


def test_one_of_each_group_of_copies_stays(spark, corpus, scratch):
    text = prose(80)
    docs = corpus([prose(60), text, text, prose(70), text])
    kept = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3]


def test_stages_but_the_last_keep_the_columns(spark, corpus, scratch):
    docs = corpus([prose(60) for _ in range(40)], langs=["xa"] * 40, sources=["s", "t"] * 20)
    assert corpus_pipeline.known_language(spark, docs, scratch).columns == docs.columns
    mixed = corpus_pipeline.weighted_mix(spark, docs, scratch)
    assert mixed.columns == docs.columns and mixed.count() >= 20
