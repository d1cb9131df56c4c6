"""Line deduplication: lines that repeat an earlier line of the corpus, word for word or nearly so, are removed.

An exact set-similarity join: the word shingles of a line are ordered by rarity, and two similar lines must share one
of their first, rarest shingles. Length and position rule out most of the lines that do; the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wellspring.llm.text import byte_sums, documents, prefix_sums, range_hashes, slices, with_lists, words
from wellspring.session import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILAR = 0.8
#: Shingles are ranked by how common their class is: the first 16 bits of their hash.
CLASSES = 1 << 16
CLASS_SHIFT = np.uint64(48)
CLASS_REST = np.uint64((1 << 48) - 1)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines of a slice that have a word: document, line number, hash of the words, first and last word; word sums."""
    breaks = np.flatnonzero(data == 10)
    bounds = np.unique(np.concatenate([offsets, breaks + 1]))
    starts, ends, of = words(data, bounds)
    sums = prefix_sums(range_hashes(byte_sums(data), starts, ends))
    worded = np.flatnonzero(np.diff(of))
    first, last = of[:-1][worded], of[1:][worded]
    at = bounds[:-1][worded]
    document = np.searchsorted(offsets, at, "right") - 1
    line = np.searchsorted(breaks, at) - np.searchsorted(breaks, offsets[document])
    return document, line, range_hashes(sums, first, last), first, last, sums


def _shingles(first: np.ndarray, last: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all lines, one line after another, and the line of each; a shorter line is one shingle."""
    n = np.maximum(last - first - SHINGLE_WORDS + 1, 1)
    of = np.repeat(np.arange(len(n)), n)
    place = np.arange(n.sum()) + (first - np.cumsum(n) + n)[of]
    return range_hashes(sums, place, np.minimum(place + SHINGLE_WORDS, last[of])), of


def _distinct(shingles: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each line in ascending order, and the line of each."""
    shingles = shingles[np.lexsort((shingles, of))]
    fresh = np.ones(len(of), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (of[1:] != of[:-1])
    return shingles[fresh], of[fresh]


def _rarity(docs: DataFrame) -> np.ndarray:
    """Ranks of a fixed number of shingle classes, rarest first; any order of shingles keeps the join exact."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                total += np.bincount((_shingles(*_lines(data, offsets)[3:])[0] >> CLASS_SHIFT).astype(np.int64), minlength=CLASSES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["class", "n"])

    counts = np.zeros(CLASSES, np.int64)
    for row in docs.mapInArrow(run, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        counts[row["class"]] = row["n"]
    ranks = np.empty(CLASSES, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(CLASSES, dtype=np.uint64)
    return ranks


def _places(docs: DataFrame) -> DataFrame:
    """Every line with a word: document, number, hash of its words, and a summary of its shingles.

    The summary is their number ``n`` and 64 ``bits``, the parities of how many of them fall on each bit. Bits that differ
    between two lines stand for at least as many shingles that only one of them has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                document, line, key, first, last, sums = _lines(data, offsets)
                shingles, of = _distinct(*_shingles(first, last, sums))
                n = np.bincount(of, minlength=len(key))
                bits = np.bitwise_xor.reduceat(np.uint64(1) << (shingles & np.uint64(63)), np.cumsum(n) - n) if len(key) else shingles
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(document)), *(pa.array(x) for x in (line, key.view(np.int64), n, bits.view(np.int64)))],
                    ["doc_id", "line", "key", "n", "bits"])

    return docs.mapInArrow(run, "doc_id long, line long, key long, n long, bits long")


def _prefixes(docs: DataFrame, ranks: np.ndarray, similar: float) -> DataFrame:
    """The rarest shingles of every line as ``token``, each with its position ``at`` among the line's shingles.

    Equal lines of one slice are reduced to one, so a line in a third of all documents adds little.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                _, _, key, first, last, sums = _lines(data, offsets)
                key, chosen = np.unique(key, return_index=True)
                shingles, of = _shingles(first[chosen], last[chosen], sums)
                # With the rank of its class in place of the class, a shingle sorts by rarity and stays unique.
                tokens, of = _distinct(shared.value[(shingles >> CLASS_SHIFT).astype(np.int64)] << CLASS_SHIFT | shingles & CLASS_REST, of)
                n = np.bincount(of, minlength=len(key))
                at = np.arange(len(of)) - (np.cumsum(n) - n)[of]
                kept = at <= (n - np.ceil(similar * n - 1e-9))[of]
                of = of[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens[kept].view(np.int64)), pa.array(key[of].view(np.int64)), pa.array(at[kept])], ["token", "key", "at"])

    return docs.mapInArrow(run, "token long, key long, at long")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """``key`` and ``shingles`` of the lines listed in the column ``lines``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                document, line, key, first, last, sums = _lines(data, offsets)
                lists = rows.column(2)
                wanted = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())) << 32 | lists.flatten().to_numpy()
                chosen = np.flatnonzero(np.isin(document << 32 | line, wanted))
                shingles, of = _distinct(*_shingles(first[chosen], last[chosen], sums))
                bounds = np.searchsorted(of, np.arange(len(chosen) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[chosen].view(np.int64)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(shingles.view(np.int64)))],
                    ["key", "shingles"])

    return docs.mapInArrow(run, "key long, shingles array<long>")


def _with_lines(docs: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Documents with an array ``lines`` of the line numbers in ``lines``."""
    return with_lists(docs, reliable_checkpoint(lines.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))), "lines", 8, how)


def repeated_lines(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that repeats an earlier one; ``docs`` has unique, non-null ids.

    Lines come in order of document id and number. A line repeats another if the Jaccard similarity of their five-word
    shingles is ``similar`` or more. A line of one to four words is one shingle, so it repeats just lines of the same
    words. A line without words repeats nothing.

    Equal lines are reduced to the first before the join. Lines that share a rare shingle are first compared to the
    earliest of them only, which settles variants of one line without pairing them all; those still unlike any earlier
    line are then compared to every earlier line that shares the shingle.
    """
    places = reliable_checkpoint(_places(docs))
    firsts = places.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.min("n").alias("n"), F.min("bits").alias("bits"))
    same = Window.partitionBy("token")
    tokens = (_prefixes(docs, _rarity(docs), similar).withColumn("low", F.min("key").over(same)).withColumn("high", F.max("key").over(same))
              .where("low < high").select("token", "key", "at").distinct().join(firsts, "key")
              .select("token", F.struct("first", "key", "n", "at", "bits").alias("own")))
    tokens = reliable_checkpoint(tokens)
    groups = tokens.groupBy("token").agg(F.min("own").alias("other"))
    with_top = tokens.join(groups, "token").where("own.key <> other.key")

    def repeats(pairs: DataFrame) -> DataFrame:
        """Keys of the lines ``own`` that are similar to the line ``other`` beside them."""
        n, m = F.col("own.n"), F.col("other.n")
        # The shingles before a shared one are rarer and not shared before it, so what is left bounds the overlap.
        overlap = F.least(n - F.col("own.at"), m - F.col("other.at"), (n + m - F.bit_count(F.col("own.bits").bitwiseXOR(F.col("other.bits")))) / 2)
        pairs = pairs.where((n >= similar * m - 1e-9) & (m >= similar * n - 1e-9) & (overlap * (1 + similar) >= similar * (n + m) - 1e-9))
        pairs = reliable_checkpoint(pairs.select("own.key", "own.first", F.col("other.key").alias("earlier"), F.col("other.first").alias("before")).distinct())
        wanted = pairs.select("first.*").union(pairs.select("before.*")).distinct()
        shingles = reliable_checkpoint(_shingle_sets(_with_lines(docs, wanted, "inner")))
        shared = F.size(F.array_intersect("x", "y"))
        return (pairs.select("key", "earlier").join(shingles.toDF("earlier", "x"), "earlier").join(shingles.toDF("key", "y"), "key")
                .where(shared * (1 + similar) >= similar * (F.size("x") + F.size("y")) - 1e-9).select("key").distinct())

    settled = reliable_checkpoint(repeats(with_top))
    others = with_top.select("token", F.col("own").alias("other"))
    pairs = (with_top.select("token", "own", "own.key").join(settled, "key", "left_anti").join(others, "token").where("other.first < own.first"))
    gone = settled.union(repeats(pairs)).withColumn("gone", F.lit(True))
    return (places.join(firsts.select("key", "first").join(gone, "key", "left"), "key")
            .where(F.col("gone").isNotNull() | (F.struct("doc_id", "line") != F.col("first"))).select("doc_id", "line"))


def without_repeated_lines(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Every document without the lines that :func:`repeated_lines` finds.

    Returns ``doc_id``, ``kept_text``, ``n_lines`` and ``n_removed``. A null text is empty, and an empty text is one
    empty line. Lines end at line feeds.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = _with_lines(docs, repeated_lines(docs, similar), "left")
    rows = rows.select("doc_id", F.split("text", "\n", -1).alias("lines"), F.coalesce("lines", F.array().cast("array<long>")).alias("gone"))
    kept = F.filter("lines", lambda x, i: ~F.array_contains("gone", i.cast("long")))
    return rows.select("doc_id", F.array_join(kept, "\n").alias("kept_text"), F.size("lines").cast("long").alias("n_lines"),
                       F.size("gone").cast("long").alias("n_removed"))


def line_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many of them repeat earlier ones, and a digest of the rest."""
    return without_repeated_lines(documents(spark, root)).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
