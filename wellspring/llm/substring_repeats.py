"""Substring deduplication over bytes: strings that an earlier document holds are cut out of later ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellspring.llm.repeats import covered, repeated_windows
from wellspring.llm.text import documents, slices, unpacked

STRING_BYTES = 50
ANCHOR_BYTES = 12


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a slice."""
    return data, offsets


def without_earlier_strings(docs: DataFrame, string_bytes: int = STRING_BYTES) -> DataFrame:
    """Every document without the bytes that lie in a string which also starts in a document with a smaller id.

    Texts are UTF-8 bytes and strings have ``string_bytes`` of them. Returns ``doc_id``, ``kept`` (binary, since a cut
    may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of cuts. Strings are judged on
    the texts as they come. A null text is empty. Documents without an id come after all others, and documents that
    share an id, or have none, lose nothing to each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    found = repeated_windows(docs, byte_units, string_bytes, min(ANCHOR_BYTES, string_bytes), earlier=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            for rows, data, offsets in slices(batch, "text"):
                sizes = np.diff(offsets)
                kept, removed, cuts = [], [], []
                for first, gone in zip(offsets[:-1], covered(rows.column(2), sizes, string_bytes)):
                    text = data[first:first + len(gone)]
                    kept.append(text[~gone].tobytes())
                    removed.append(int(gone.sum()))
                    cuts.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, cuts))],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return found.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def string_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, how many of them earlier documents hold, in how many cuts, and a digest of the rest."""
    return without_earlier_strings(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
