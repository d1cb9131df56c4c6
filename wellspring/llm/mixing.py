"""Mixing sources to target weights: how many words of each source a training mix takes, and which documents.

Documents are dealt into blocks, the mix takes whole blocks, and a splitting tree deals the blocks to output shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wellspring.llm.text import documents, word_count
from wellspring.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that the mix should take of each source: ``source``, ``n_docs``, ``source_size`` and ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the words of all sources by weight. No
    target exceeds ``most`` times its source; what is cut off goes to the others by weight. In order of cap per weight,
    a source is cut off just if the level that the sources from it on would share reaches its cap, so two running sums
    over one row per source settle it.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cap, weight = F.col("source_size") * float(most), F.col("weight")
    ordered = Window.orderBy(cap / weight, F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    capped = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn % len(weights) + 1))
    capped = capped.withColumn("total", F.sum("source_size").over(everything).cast("double"))
    before = F.coalesce(F.sum(cap).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum(weight).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    capped = capped.withColumn("capped", (F.col("total") - before) / onward >= cap / weight)
    rest = F.col("total") - F.sum(F.when(F.col("capped"), cap).otherwise(0.0)).over(everything)
    level = F.try_divide(rest, F.sum(F.when(F.col("capped"), 0.0).otherwise(weight)).over(everything))
    return capped.withColumn("target", F.when(F.col("capped"), cap).otherwise(weight * level)).select(
        "source", "n_docs", F.col("source_size").cast("long"), "target")


def _placed(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the figures of their source and a ``block``; a source has about 16 times the root of its documents."""
    sources = targets.withColumnRenamed("source", "of").withColumn("blocks", F.ceil(16 * F.sqrt("n_docs")).cast("long"))
    return (docs.join(sources, docs["source"].eqNullSafe(sources["of"])).drop("of")
            .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks"))))


def drawn_blocks(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Every time the mix takes a block: ``source``, ``block`` and ``turn``, from 0.

    A source is taken whole as often as its target holds it. Of the remainder, blocks are taken in random order as long
    as they fit, and then the one block that comes closest to what is still missing.
    """
    blocks = _placed(sizes, targets, seed).groupBy("source", "block").agg(
        F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-9)
    by_source = Window.partitionBy("source")
    blocks = (blocks.withColumn("whole", whole).withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
              .withColumn("upto", F.sum("words").over(by_source.orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")))
              .withColumn("fits", F.col("upto") <= F.col("missing")))
    gap = F.col("missing") - F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))).over(by_source), F.lit(0))
    blocks = blocks.withColumn("gap", gap).withColumn("off", F.when(~F.col("fits"), F.abs(F.col("words") - F.col("gap"))))
    nearest = F.row_number().over(by_source.orderBy(F.asc_nulls_last("off"), "block")) == 1
    extra = F.col("fits") | (nearest & (F.col("off") < F.col("gap")))
    turns = F.col("whole").cast("int") + F.coalesce(extra, F.lit(False)).cast("int")
    return (blocks.withColumn("turns", turns).where("turns > 0")
            .select("source", "block", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn")))


def shard_quota(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Draws of each source that fall to ``shard`` of ``shards``: the first one and their number.

    The shards are halved again and again. At each halving, a multivariate hypergeometric draw decides how many of the
    blocks of each source go to the left half, so every block goes to one shard and each shard is a random sample.
    The draws depend on the seed and the halving only, so each task walks from the root to its own shard by itself.
    """
    first, left, right = np.zeros_like(quotas), 0, shards
    while right - left > 1:
        middle = (left + right) // 2
        share = int(quotas.sum()) * (middle - left) // (right - left)
        taken = np.random.default_rng([seed, left, right]).multivariate_hypergeometric(quotas, share, method="marginals")
        if shard < middle:
            quotas, right = taken, middle
        else:
            first, quotas, left = first + taken, quotas - taken, middle
    return first, quotas


def shard_draws(spark: SparkSession, quotas: dict[int, int], shards: int, seed: int = 0) -> DataFrame:
    """``shard`` of every draw: ``source_no`` and ``draw``, from 0 up to the quota of the source."""
    numbers, counts = np.array(sorted(quotas), np.int64), np.array([quotas[k] for k in sorted(quotas)], np.int64)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                first, count = shard_quota(counts, shards, int(shard), seed)
                yield pd.DataFrame({"shard": shard, "source_no": numbers, "first": first, "n": count})

    ranges = spark.range(shards).mapInPandas(walk, "shard long, source_no long, first long, n long").where("n > 0")
    return ranges.select("shard", "source_no", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS,
                shard_words: int = 50_000_000, seed: int = 0) -> DataFrame:
    """A mix of ``docs`` in which each source has its target share: one row for each time a document is taken.

    All columns of ``docs`` return, and ``mix_size`` (words), ``mix_turn`` (from 0), ``mix_shard`` and ``mix_order``, a
    random number to sort a shard by; columns of ``docs`` with these names are replaced. A document is taken ``most``
    times at the most. Sources, ids and texts may be null; a document without words is taken like its block. Rows that
    share an id are taken together. The same rows and seed give the same mix, whatever their partitions.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_size", "mix_turn", "mix_shard", "mix_order")
    sizes = reliable_checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = reliable_checkpoint(source_targets(sizes, weights, most))
    random_order = F.xxhash64("block", "turn", F.lit(seed + 2))
    draws = reliable_checkpoint(drawn_blocks(sizes, targets, seed).withColumn(
        "draw", F.row_number().over(Window.partitionBy("source").orderBy("turn", random_order, "block")).cast("long") - 1))
    # One row per source: its number, and how many blocks the mix takes of it.
    named = draws.groupBy("source").agg(F.count("*").alias("n")).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).cast("long"))
    named = reliable_checkpoint(named)
    quotas = {r["source_no"]: r["n"] for r in named.collect()}
    total = targets.agg(F.sum("target")).first()[0] or 0
    shards = shard_draws(spark, quotas, max(1, round(total / shard_words)), seed) if quotas else spark.createDataFrame([], "shard long, source_no long, draw long")
    numbered = draws.join(named.select(F.col("source").alias("of"), "source_no"), F.col("source").eqNullSafe(F.col("of")))
    dealt = numbered.join(shards, ["source_no", "draw"]).select(
        F.col("source").alias("of"), F.col("block").alias("of_block"), F.col("turn").alias("mix_turn"), F.col("shard").alias("mix_shard"))
    columns = [docs[c] for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("mix_size"))
    rows = _placed(rows, targets, seed)
    return (rows.join(dealt, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
            .select("row.*", "mix_size", "mix_turn", "mix_shard",
                    F.xxhash64("doc_id", "mix_turn", F.lit(seed + 3)).alias("mix_order")))


def mixed_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, beside the document's size and its source's size and target."""
    docs = documents(spark, root)
    taken = mix_sources(docs).groupBy("doc_id").agg(F.sum("mix_size").alias("taken"))
    sizes = reliable_checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes).withColumnRenamed("source", "of")
    return (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
