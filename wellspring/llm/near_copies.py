"""Near-duplicate documents by SimHash: fingerprints of word shingles, linked where few of their 64 bits differ."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellspring.llm.components import connected_components
from wellspring.llm.text import documents
from wellspring.session import reliable_checkpoint

SEED = 42
SEGMENTS = 8
WIDTH = 64 // SEGMENTS


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; shingles are ``shingle_words`` words joined
    by one space, repeats included. A shorter text is one shingle; a text without words has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the SimHash as a signed long, for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def _turned(bits, segment: int):
    """The fingerprint read from ``segment`` on, around the ring of segments."""
    shift = WIDTH * segment
    return bits if not shift else F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, 64 - shift))


def close_pairs(prints: DataFrame, most: int = 2, dense: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``bits`` which differ in up to ``most`` bits.

    Pigeonring filter: lay the segments of a fingerprint in a ring. If two fingerprints differ in ``most`` bits at the
    most, then from some segment on every chain of l consecutive segments differs in l * most / SEGMENTS bits at the
    most. While that budget is below one bit the segments are equal, so they are the key of an equality join; the
    longer chains are checked next, and the whole distance last.

    Keys shared by more than ``dense`` fingerprints are not paired. With ``most`` = 2, two fingerprints are close just
    if some value lies within one bit of both; so those fingerprints are grouped by the 65 values around each, where
    a group has 65 members at the most, and joined to the smallest member. This loses no connection. For another
    ``most`` all keys are paired.
    """
    if not 0 < most < SEGMENTS:
        raise ValueError(f"most has to be between 1 and {SEGMENTS - 1}")
    exact = (SEGMENTS - 1) // most
    turned = F.explode(F.array(*(F.struct(F.lit(i).alias("segment"), _turned(F.col("bits"), i).alias("ring"))
                                 for i in range(SEGMENTS))))
    chains = (prints.select("bits", turned.alias("x")).select("bits", "x.segment", "x.ring")
              .withColumn("chain", F.shiftrightunsigned("ring", 64 - WIDTH * exact)))
    shared = chains.groupBy("segment", "chain").agg(F.count("*").alias("members")).where("members > 1")
    chains = reliable_checkpoint(chains.join(shared, ["segment", "chain"]))
    paired = chains.where(F.col("members") <= dense) if most == 2 else chains
    other = paired.select("segment", "chain", F.col("bits").alias("b"), F.col("ring").alias("other"))
    differ = F.col("ring").bitwiseXOR(F.col("other"))
    pairs = paired.join(other, ["segment", "chain"]).where("bits < b")
    for length in range(exact + 1, SEGMENTS):
        pairs = pairs.where(F.bit_count(F.shiftrightunsigned(differ, 64 - WIDTH * length)) <= length * most // SEGMENTS)
    pairs = pairs.where(F.bit_count(differ) <= most).select(F.col("bits").alias("a"), "b")
    if most != 2:
        return pairs.distinct()
    crowded = chains.where(F.col("members") > dense).select("bits").distinct()
    around = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("bits").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    groups = (crowded.select("bits", F.explode(F.concat(F.array("bits"), around)).alias("centre"))
              .groupBy("centre").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1))
    stars = groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")
    return pairs.union(stars).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 3, most: int = 2) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``bits`` and ``component_id``, one row per row of ``docs``.

    Fingerprints are linked at up to ``most`` differing bits; ``component_id`` is the smallest ``doc_id`` reachable,
    the document's own included. Equal fingerprints are first reduced to one, whatever their number. A null or empty
    text has the fingerprint zero. A row without id is grouped like any other, but never names a group unless no
    member has an id. Other columns of ``docs`` are ignored.
    """
    prints = reliable_checkpoint(fingerprints(docs, shingle_words))
    distinct = reliable_checkpoint(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_pairs(distinct.select("bits"), most))
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(named, "root").select("bits", "component_id")
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document: three-word shingles, up to two differing bits, fingerprints in hexadecimal."""
    return near_copies(documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
