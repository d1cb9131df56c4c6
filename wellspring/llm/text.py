"""Array views of text columns, shared by the operators that hash words or bytes inside Spark tasks.

A slice of an Arrow batch becomes one array of UTF-8 bytes with the offsets of its documents, so words are found and
ranges hashed for many documents at once. Slices stay small, so a task's memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellspring.session import table_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: A word, for Spark's regular expressions: a run of anything but that white space.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 19
#: Lists of places in texts up to this size are sent to every task, so that the texts need no shuffle.
BROADCAST_BYTES = 32 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

is_space = np.zeros(256, bool)
is_space[list(SPACE_BYTES)] = True


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below ``root``."""
    return spark.read.parquet(table_path(root, "documents"))


def word_count(text) -> F.Column:
    """Number of words of a text column; null counts as no text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_lists(docs: DataFrame, lists: DataFrame, name: str, item_bytes: int, how: str) -> DataFrame:
    """``doc_id`` and ``text`` of documents, and the array ``name`` that ``lists`` has for them; texts are only shuffled if the lists are large."""
    size = lists.agg(F.sum(F.size(name) * item_bytes + 48)).first()[0] or 0
    return docs.join(F.broadcast(lists) if size <= BROADCAST_BYTES else lists, "doc_id", how).select("doc_id", "text", name)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``most`` bytes of text: the rows, their UTF-8 bytes and the offsets of each text.

    A null text is an empty one. A text longer than ``most`` is a slice of its own.
    """
    if not batch.num_rows:
        return
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(texts))
        yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``text`` compressed, each text by itself, which halves what a shuffle of texts writes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for rows, data, offsets in (part for batch in batches for part in slices(batch, "text")):
            yield _with_text(rows, pa.array([pack(data[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary()))

    return docs.mapInArrow(run, ", ".join(f"`{c}` {'binary' if c == 'text' else t}" for c, t in docs.dtypes))


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of :func:`packed` rows with their texts, a slice at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for rows, data, offsets in (part for batch in batches for part in slices(batch, "text")):
        yield _with_text(rows, pa.array([unpack(data[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary()).cast(pa.string()))


def _with_text(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([texts if name == "text" else rows.column(i) for i, name in enumerate(rows.schema.names)], rows.schema.names)


def words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = is_space) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the offsets of each document's words; ``gap`` marks separating bytes."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    apart = gap[data]
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[0], after[-1] = True, True
    before[1:], after[:-1] = apart[:-1], apart[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = True, True
    starts, ends = np.flatnonzero(~apart & before), np.flatnonzero(~apart & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finaliser of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums of a polynomial over 64-bit symbols, from which :func:`range_hashes` takes the hash of any range."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(_BASE, len(symbols)), out=sums[1:])
    return sums


def byte_sums(data: np.ndarray) -> np.ndarray:
    """:func:`prefix_sums` over bytes."""
    return prefix_sums(_SYMBOLS[data])


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges [start, end); equal ranges have equal hashes wherever they lie."""
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """:func:`range_hashes` of words in ascending order, a stretch of text at a time, so long texts take little memory."""
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        sums = byte_sums(data[low:ends[last - 1]])
        hashes[first:last] = range_hashes(sums, starts[first:last] - low, ends[first:last] - low)
        first = last
    return hashes
