"""Exact search for sequences of a fixed length that occur more than once in a corpus.

A text is a sequence of units: bytes, or words as 64-bit hashes. Its windows of ``length`` units are not compared one
by one. Each window has an anchor, the sub-sequence of ``gram`` units with the smallest hash in it, so equal windows
have equal anchors; neighbouring windows with one anchor form a span. Spans are compared as wholes first, which settles
copied text. Different spans can only share a window if they also agree on one side of the anchor, half way to the end
of a window or more; where they do, their own text follows them to the task of their anchor, which compares window by
window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wellspring.llm.text import byte_sums, mixed, packed, prefix_sums, range_hashes, slices, unpacked
from wellspring.session import reliable_checkpoint

#: A slice's text as units, bytes or 64-bit hashes, with the offsets of its documents.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
PLACE_BITS = np.uint64(28)
#: A span's print in one long: 32 bits of its content, 13 on each side of the anchor, and the number of windows (6 bits).
SIDE_BITS = 13
WINDOW_BITS = 6
MOST_WINDOWS = (1 << WINDOW_BITS) - 1
#: Documents without an id come after all others.
LAST_ID = (1 << 63) - 1


def _anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest gram in each window of ``width`` grams."""
    places = np.arange(len(grams), dtype=np.uint64)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    least, reach = grams & ~low | places & low, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    starts = places[:len(least)]
    return (starts + ((least - starts) & low)).astype(np.int64)


def spans(units: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Document, first window, print, anchor hash and content hash of every span of a slice."""
    if len(units) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = byte_sums(units) if units.dtype == np.uint8 else prefix_sums(units)
    firsts = np.arange(len(units) - gram + 1)
    grams = range_hashes(sums, firsts, firsts + gram)
    anchors = _anchors(grams, length - gram + 1)
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + length <= offsets[of + 1])
    if not len(inside):
        return spans(units[:0], offsets[:1], length, gram)
    anchor, document = anchors[inside], of[inside]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(document) != 0)]))
    n = np.diff(np.append(new, len(inside)))
    at, middle, document = inside[new], anchor[new], document[new]
    content = range_hashes(sums, at, at + n - 1 + length)
    # Of the units of a window beside its anchor, at least half lie on one side.
    half = -(-(length - gram) // 2)
    prints = content >> np.uint64(32)
    for first, last in ((middle - half, middle + gram), (middle, middle + gram + half)):
        whole = (first >= offsets[document]) & (last <= offsets[document + 1])
        side = range_hashes(sums, np.where(whole, first, at), np.where(whole, last, at + n - 1 + length))
        prints = prints << np.uint64(SIDE_BITS) | side >> np.uint64(64 - SIDE_BITS)
    prints = prints << np.uint64(WINDOW_BITS) | n.astype(np.uint64)
    return document, at - offsets[document], prints.view(np.int64), grams[middle], content


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    """The ids that order the documents."""
    return rows.column(1).fill_null(LAST_ID).to_numpy(zero_copy_only=False)


def _span_rows(docs: DataFrame, units: Units, length: int, gram: int, earlier: bool) -> DataFrame:
    """Spans of all documents; those that equal spans of the same slice settle are marked and spread at random.

    Unless ``earlier``, equal spans of one document are one row. Spans stay in the order of the text, which lets the
    shuffle compress what neighbours have in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                document, at, prints, anchor, content = spans(*units(data, offsets), length, gram)
                if not len(at):
                    continue
                ids = _ids(rows)[document]
                order = np.lexsort((ids, content))
                fresh = np.concatenate([[True], np.diff(content[order]) != 0])
                group = np.cumsum(fresh) - 1
                sure, spare = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
                sure[order] = ids[order] > ids[order][fresh][group] if earlier else np.bincount(group)[group] > 1
                spare[order] = sure[order] if earlier else ~fresh
                alone = mixed(content + mixed(ids.astype(np.uint64) + mixed(at.astype(np.uint64))))
                anchor = np.where(spare, alone, anchor).view(np.int64)
                kept = slice(None) if earlier else np.sort(order[fresh | (np.diff(ids[order], prepend=ids[order][:1]) != 0)])
                keys = rows.column(0).to_numpy(zero_copy_only=False)[document]
                yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (keys, ids, anchor, prints, at << 1 | sure)],
                                                 ["key", "doc_id", "anchor", "print", "place"])

    return docs.mapInArrow(run, "key long, doc_id long, anchor long, print long, place long")


def _stretches(units: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given stretches of ``units`` one after another, and their offsets."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return units[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)], offsets


def _open_rows(docs: DataFrame, units: Units, length: int, gram: int) -> DataFrame:
    """The spans in the column ``open`` with their anchor and ``content``, the units of all their windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            for rows, data, offsets in slices(batch, "text"):
                own, starts = units(data, offsets)
                opened = rows.column(3)
                document = np.repeat(np.arange(len(opened)), np.diff(opened.offsets.to_numpy()))
                at, n = (opened.flatten().field(i).to_numpy() for i in (0, 1))
                own, starts = _stretches(own, starts[document] + at, n + length - 1)
                stretch, first, prints, anchor, _ = spans(own, starts, length, gram)
                content, ends = _stretches(own, starts[stretch] + first, (prints & MOST_WINDOWS) + length - 1)
                content = pa.Array.from_buffers(pa.binary(), len(first), [None, *map(pa.py_buffer, ((ends * own.itemsize).astype(np.int32), content))])
                keys, ids = rows.column(0).to_numpy(zero_copy_only=False), _ids(rows)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (keys[document[stretch]], ids[document[stretch]], anchor.view(np.int64), at[stretch] + first)), content],
                    ["key", "doc_id", "anchor", "at", "content"])

    return docs.mapInArrow(run, "key long, doc_id long, anchor long, at long, content binary")


def _runs(marks: pa.ListArray) -> pa.ListArray:
    """Marked windows in as few runs as possible. A mark is a window and 63 bits, for it and those that follow."""
    flat = marks.flatten()
    bits = np.unpackbits(flat.field(1).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int8)
    steps = np.diff(bits, axis=1, prepend=np.int8(0))  # bit 63 is never set, so every run ends
    row, begin = np.nonzero(steps == 1)
    n = np.nonzero(steps == -1)[1] - begin
    # Runs of all lists on one line, far enough apart that those of different lists never touch.
    lists = np.repeat(np.arange(len(marks)), np.diff(marks.offsets.to_numpy()))
    first = (lists << 32 | flat.field(0).to_numpy())[row] + begin
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate((first + n)[order])
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(first)), bool), first[1:] > end[:-1]]))
    last = np.append(new[1:], len(first))[:len(new)] - 1
    parts = pa.StructArray.from_arrays([pa.array(first[new] & 0xFFFFFFFF), pa.array(end[last] - first[new])], ["at", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first[new] >> 32, np.arange(len(marks) + 1)).astype(np.int32)), parts)


def _runs_by_key(marks: DataFrame, *kinds: str) -> DataFrame:
    """For every ``key``, the runs of the windows that ``at`` and ``mask`` name, for each kind in which they count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(i, 256) for batch in batches for i in range(0, batch.num_rows, 256)):
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(_runs, rows.columns[1:])], rows.schema.names)

    # The single marks are shuffled, not partial lists: hardly any task has two of one text.
    lists = marks.repartition("key").groupBy("key").agg(*(F.collect_list(F.when(F.col(kind), F.struct("at", "mask"))).alias(kind) for kind in kinds))
    return lists.mapInArrow(run, ", ".join(["key long", *(f"{kind} array<struct<at: long, n: long>>" for kind in kinds)]))


def repeated_windows(docs: DataFrame, units: Units, length: int, gram: int, earlier: bool) -> DataFrame:
    """All documents with their repeated windows in ``runs``, an array of the first window of each run and their number.

    With ``earlier``, a window counts if a document with a smaller id holds it too, and all such windows are in
    ``runs``. Otherwise it counts if it occurs anywhere else, the same document included, and ``runs`` has it at least
    once for each document that holds it. Runs may touch or overlap, and ``text`` is packed. ``docs`` has the columns
    ``key`` (long, not nullable), ``doc_id`` (long) and ``text``; rows with one key have to be equal.

    All spans are shuffled once, by anchor. Equal spans within a slice of a task are reduced to one before that, so a
    passage in a third of all documents is no heavier than others. The texts are shuffled once, by key: the spans that
    are compared window by window and the result are read from the same shuffle.
    """
    gram = max(gram, length + 1 - MOST_WINDOWS)
    bits = lambda shift: F.shiftright("print", shift).bitwiseAND((1 << SIDE_BITS) - 1)
    rows = (_span_rows(docs, units, length, gram, earlier).repartition("anchor")
            .withColumn("sure", F.col("place").bitwiseAND(1) == 1)
            .withColumn("met", F.count("*").over(Window.partitionBy("anchor")) > 1).where("met or sure")
            .withColumn("left", bits(WINDOW_BITS + SIDE_BITS)).withColumn("right", bits(WINDOW_BITS)))
    same = Window.partitionBy("anchor", "print")

    def related(on: str) -> Column:
        window = Window.partitionBy("anchor", on)
        return F.min("print").over(window) < F.max("print").over(window)

    rows = (rows.withColumn("first_id", F.min("doc_id").over(same))
            .withColumn("others", F.lit(False) if earlier else F.count("*").over(same) > 1)
            .withColumn("open", (related("left") | related("right")) & (F.col("doc_id") == F.col("first_id")))
            .withColumn("sure", F.col("sure") | F.col("others") | (F.lit(earlier) & (F.col("doc_id") > F.col("first_id"))))
            .where("sure or open"))
    full = F.expr(f"shiftrightunsigned(-1L, 64 - cast(print & {MOST_WINDOWS} as int))")
    marks = reliable_checkpoint(_runs_by_key(rows.select("key", F.shiftright("place", 1).alias("at"), full.alias("mask"), "sure", "open"), "sure", "open"))

    # Without nulls, no join adds a filter of its own, so both read one shuffle.
    texts = packed(docs.select("key", "doc_id", "text")).withColumn("key", F.coalesce("key", F.lit(0))).repartition("key")
    opened = texts.join(marks.where(F.size("open") > 0).select("key", "open"), "key").select("key", "doc_id", "text", "open")
    width = 1 if units(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].dtype == np.uint8 else 8
    last = F.floor(F.octet_length("content") / width).cast("int") - length
    window = F.xxhash64(F.substring("content", F.col("i") * width + 1, F.lit(length * width)))
    same = Window.partitionBy("anchor", "window")
    again = F.col("doc_id") > F.min("doc_id").over(same) if earlier else F.count("*").over(same) > 1
    found = (_open_rows(opened, units, length, gram).repartition("anchor").withColumn("i", F.explode(F.sequence(F.lit(0), last)))
             .select("key", "doc_id", "anchor", "at", "i", window.alias("window")).withColumn("again", again).where("again")
             .groupBy("anchor", "key", "at").agg(F.expr("bit_or(shiftleft(1L, i))").alias("mask")).select("key", "at", "mask"))
    found = _runs_by_key(found.withColumn("found", F.lit(True)), "found")
    runs = F.concat(*(F.coalesce(name, F.array().cast("array<struct<at: long, n: long>>")) for name in ("sure", "found")))
    return texts.join(marks.select("key", "sure"), "key", "left").join(found, "key", "left").select("doc_id", "text", runs.alias("runs"))


def covered(runs: pa.Array, sizes: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each document, which of its units lie in a repeated window."""
    for found, size in zip(runs, sizes):
        steps = np.zeros(size + 1, np.int64)
        if len(found.values):
            at, n = found.values.field(0).to_numpy(), found.values.field(1).to_numpy()
            np.add.at(steps, at, 1)
            np.add.at(steps, at + n - 1 + length, -1)
        yield np.cumsum(steps[:-1]) > 0
