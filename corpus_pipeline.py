"""The corpus pipeline: raw documents in, token files of a deduplicated, decontaminated and weighted mix out.

``STAGES`` lists the stages in order. Each is a function of (session, documents, folder of tables) that returns a
DataFrame; :func:`run` writes each result as Parquet in the cluster's shared folder and gives it to the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from wellspring.llm.benchmark_leaks import find_leaks
from wellspring.llm.language import identify, train
from wellspring.llm.mixing import mix_sources
from wellspring.llm.near_copies import near_copies
from wellspring.llm.text import documents
from wellspring.llm.token_files import encode_documents
from wellspring.session import checkpoint_root, table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters, or too unlike every labelled language, go."""
    return identify(docs, train(docs)).where("not lang_rejected").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    first = near_copies(docs).select(F.col("component_id").alias("kept_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"])).select([docs[c] for c in docs.columns])


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Each is judged by its own text, also where ids are missing or repeated."""
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.withColumn("doc_id", key), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select(F.col("doc_id").alias("leaked")).distinct(), key == F.col("leaked"), "left_anti")


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so that the sources have their target shares of all words."""
    return mix_sources(docs).select(docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and the range of every document in them."""
    return encode_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("near-copy removal", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mixing", weighted_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``; returns the token range of every document of the mix."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
