"""Exact deduplication by sorting content: equal texts become neighbours, and one row of each run of equals stays."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellspring.llm.text import documents
from wellspring.session import reliable_checkpoint

#: Bytes of a text that the splitters of the sort see; the sort itself and the comparison see whole texts.
SPLITTER_BYTES = 32
ROWS = "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, part int, edge boolean"
ROWS_PER_BATCH = 10_000


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], bytes]]:
    """Ids and text of every run of equal neighbours, each text compared with the one before in full."""
    ids, current = [], None
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if text != current:
                if ids:
                    yield ids, current
                ids, current = [], text
            ids.append(doc_id)
    if ids:
        yield ids, current


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row of a sorted partition with its run; ``edge`` marks the first and the last run of the partition."""
    part, names = TaskContext.get().partitionId(), [field.split()[0] for field in ROWS.split(", ")]

    def batch(runs: list[tuple[list[int | None], str, bool]]) -> pa.RecordBatch:
        rows = [(doc_id, ids[0], len(ids), at == 0, digest, part, edge) for ids, digest, edge in runs for at, doc_id in enumerate(ids)]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int32(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    waiting, size, first = [], 0, True
    for ids, text in _runs(batches):
        if size >= ROWS_PER_BATCH:
            yield batch(waiting)
            waiting, size = [], 0
        waiting.append((ids, hashlib.sha256(text).hexdigest(), first))
        size, first = size + len(ids), False
    if waiting:
        ids, digest, _ = waiting[-1]
        yield batch([*waiting[:-1], (ids, digest, True)])


def exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Groups of documents whose texts are the same after lower-casing A-Z: one row for each row of ``docs``.

    Returns ``doc_id``, ``keep_id`` (the document of the group that stays: the one with the ``smallest`` or the
    ``largest`` id), ``group_size``, ``kept`` and ``text_sha256``, the digest of the lower-cased text. A null text is an
    empty one. Rows without an id stay only if no row of the group has one, and of rows that share the id that stays,
    one is ``kept``. Other columns of ``docs`` are ignored.

    Texts are range-partitioned by their first bytes, a hash and the id, so neither a common opening nor a large group
    of copies lands in one task, and sorted there with spilling to disk. A group that goes on in the next partition is
    put together from its runs, of which there are two for each partition at the most.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep has to be 'smallest' or 'largest', not {keep!r}")
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    first = F.asc_nulls_last("doc_id") if keep == "smallest" else F.desc_nulls_last("doc_id")
    rows = docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text"))
    rows = rows.select("doc_id", "text", F.substring("text", 1, SPLITTER_BYTES).alias("head"), F.xxhash64("text").alias("hash"))
    ordered = rows.repartitionByRange("head", "hash", first).sortWithinPartitions("head", "hash", "text", first)
    marked = reliable_checkpoint(ordered.select("doc_id", "text").mapInArrow(_marked, ROWS))
    runs = marked.where("edge").groupBy("text_sha256", "part").agg(F.first("keep_id").alias("keep_id"), F.first("group_size").alias("size"))
    wide = runs.groupBy("text_sha256").agg(F.min(F.struct("part", "keep_id")).alias("top"), F.sum("size").alias("size"), F.count("*").alias("parts"))
    wide = wide.where("parts > 1").select(F.col("text_sha256").alias("of"), "top", "size")
    split = F.col("of").isNotNull()
    return marked.join(F.broadcast(wide), F.col("edge") & (F.col("text_sha256") == F.col("of")), "left").select(
        "doc_id", F.when(split, F.col("top.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("kept") & (~split | (F.col("part") == F.col("top.part")))).alias("kept"), "text_sha256")


def newest_of_equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Copy group of every document; the document with the largest id of each group stays."""
    return exact_copies(documents(spark, root), keep="largest")
