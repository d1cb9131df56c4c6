"""Benchmark decontamination: documents that hold a benchmark item, word for word or with a few words edited.

Edit distance is hard to search for, Hamming distance is easy: CGK random walks embed word sequences so that few edits
leave most positions equal, bit sampling finds windows that agree with an item, and an edit-distance check decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellspring.llm.text import documents, mixed, slices, word_hashes, words
from wellspring.session import table_path

#: Shorter items are no passage that could be told from chance.
LEAST_WORDS = 5
LENGTH_STEP = 8
BLOCK_BYTES = 16 << 20
#: The samples of a table lie this close together on the walk: where two walks are in step, they mostly stay so for a while.
STRETCH = 16
#: Edited items on which the number of tables is measured, and the most tables tried.
TRIALS = 500
MOST_TABLES = 1000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: ASCII characters other than letters and digits separate words here, so punctuation and layout do not hide a leak.
_GAP = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@dataclass
class Items:
    """Benchmark items as arrays of word hashes, and the search tables over them."""

    ids: list[int]
    words: list[np.ndarray]
    edits: float
    recall: float
    samples: int
    seed: int = 0

    def __post_init__(self) -> None:
        self.vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *self.words]))
        self.numbered = [np.searchsorted(self.vocabulary, w) for w in self.words]
        n = np.uint64(len(self.vocabulary))
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.uint64)] + [w[:-1].astype(np.uint64) * n + w[1:].astype(np.uint64) for w in self.numbered]))
        #: By length class, for items of up to that many words: the keys of each table and the item of each key.
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.tables: dict[int, int] = {}
        self.least_pairs: dict[int, int] = {}
        of = np.array([-(-len(w) // LENGTH_STEP) * LENGTH_STEP for w in self.words])
        for size in np.unique(of).tolist():
            members = np.flatnonzero(of == size)
            self.tables[size] = self.tables_needed([self.numbered[i] for i in members], size)
            text = np.concatenate([self.numbered[i] for i in members] + [np.zeros(2 * size, np.int64)])
            starts = np.cumsum([0] + [len(self.numbered[i]) for i in members])[:-1]
            keys = self.keys(text, starts, size)
            order = np.argsort(keys, axis=1, kind="stable")
            self.classes[size] = [(k[o], members[o]) for k, o in zip(keys, order)]
            # Each edit spoils two word pairs at the most, so a window with fewer of an item's pairs holds no leak.
            lengths = np.array([len(self.numbered[i]) for i in members])
            self.least_pairs[size] = max(1, int((lengths - 1 - 2 * (self.edits * lengths).astype(int)).min()))

    def keys(self, text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """For each table, the sampled positions of the CGK walk over the window at each start, as one number.

        A walk copies the word it stands on and then either stays or moves on; which of them is drawn for each step and
        word alike in all windows. Two windows that differ by an edit fall into step again soon after it.
        """
        return np.stack([self.table_keys(text, starts, size, table) for table in range(self.tables[size])])

    def table_keys(self, text: np.ndarray, starts: np.ndarray, size: int, table: int) -> np.ndarray:
        """:meth:`keys` of one table. The first one samples steps that cannot leave an item, so it finds all exact passages."""
        random = np.random.default_rng([self.seed, size, table])
        steps = LENGTH_STEP if size <= LENGTH_STEP else 2 * (size - LENGTH_STEP)
        width = min(STRETCH, steps) if table else LEAST_WORDS
        first = random.integers(steps - width + 1) if table else 0
        chosen = set((first + random.choice(width, min(self.samples, width), replace=False)).tolist())
        moves = random.integers(0, 2, (max(chosen) + 1, 1024), dtype=np.int8)
        at, key = starts.copy(), np.full(len(starts), size, np.uint64)
        for step in range(max(chosen) + 1):
            word = text[at]
            if step in chosen:
                key = mixed(key * np.uint64(31) + word.astype(np.uint64) + np.uint64(1))
            at += moves[step][word & 1023]
        return key

    def tables_needed(self, members: list[np.ndarray], size: int) -> int:
        """How many tables find a share ``recall`` of passages with as many edits as allowed, measured on edited members."""
        random = np.random.default_rng([self.seed, size])
        parts = []
        for i in random.integers(len(members), size=TRIALS):
            item = members[i]
            # What follows an item differs from what follows the passage.
            parts += [item, np.zeros(2 * size, np.int64), edited(item, int(self.edits * len(item)), len(self.vocabulary), random),
                      np.full(2 * size, len(self.vocabulary))]
        starts = np.cumsum([0] + [len(x) for x in parts])[:-1]
        text, found = np.concatenate(parts), np.zeros(TRIALS, bool)
        for table in range(MOST_TABLES):
            found |= self.table_keys(text, starts[::4], size, table) == self.table_keys(text, starts[2::4], size, table)
            if found.mean() >= self.recall:
                return table + 1
        raise ValueError(f"{MOST_TABLES} tables do not find a share {self.recall} of passages with a share {self.edits} of words edited")


def edited(item: np.ndarray, edits: int, vocabulary: int, random: np.random.Generator) -> np.ndarray:
    """``item`` with ``edits`` words at random places dropped, changed, or preceded by another one."""
    places, kinds = random.choice(len(item), edits, replace=False), random.integers(3, size=edits)
    text = item.copy()
    text[places[kinds == 1]] = random.integers(vocabulary, size=(kinds == 1).sum())
    before = places[kinds == 2]
    text = np.insert(text, before, random.integers(vocabulary, size=len(before)))
    dropped = places[kinds == 0]
    return np.delete(text, dropped + (before[None] <= dropped[:, None]).sum(axis=1))


def least_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into a prefix of ``text``, and the length of that prefix."""
    if np.array_equal(item, text[:len(item)]):
        return 0, len(item)
    row = np.arange(len(text) + 1)
    along = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        cost = np.empty_like(row)
        cost[0] = i
        cost[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(cost - along) + along
    return int(row.min()), int(row.argmin())


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, of = words(data, offsets, _GAP)
    return word_hashes(_LOWER[data], starts, ends), of


def _search(items: Items, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Document number, item number, first word, words and edits of each leak in a slice of documents."""
    hashes, of = _word_hashes(data, offsets)
    if len(hashes) < LEAST_WORDS:
        return
    found = np.searchsorted(items.vocabulary, hashes)
    found[found == len(items.vocabulary)] = 0
    text = np.where(items.vocabulary[found] == hashes, found, 0)
    # A document's last window must not run into the next one: every document ends with unknown words.
    longest = max(items.classes)
    last = np.searchsorted(of, np.arange(len(text)), "right") - 1
    pair = text[:-1].astype(np.uint64) * np.uint64(len(items.vocabulary)) + text[1:].astype(np.uint64)
    near = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0) & (last[:-1] == last[1:]))
    shared = np.zeros(len(text) + 1, np.int64)
    hit = np.searchsorted(items.pairs, pair[near])
    hit[hit == len(items.pairs)] = 0
    shared[near[items.pairs[hit] == pair[near]] + 1] = 1 if len(items.pairs) else 0
    shared = np.cumsum(shared)
    padded = np.concatenate([text, np.zeros(2 * longest, np.int64)])
    seen = set()
    for size, tables in items.classes.items():
        ends = np.minimum(np.arange(len(text)) + size + int(items.edits * size), len(text))
        starts = np.flatnonzero(shared[ends] - shared[:-1] >= items.least_pairs[size])
        if not len(starts):
            continue
        for (keys, members), own in zip(tables, items.keys(padded, starts, size)):
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            for i in np.flatnonzero(high > low):
                for item in members[low[i]:high[i]]:
                    seen.add((int(last[starts[i]]), int(item), int(starts[i])))
    for document, item, start in sorted(seen):
        sought = items.numbered[item]
        most = int(items.edits * len(sought))
        passage = text[start:min(start + len(sought) + most, of[document + 1])]
        # Each edit takes away one of the item's words at the most.
        if np.isin(sought, passage).sum() < len(sought) - most:
            continue
        edits, n = least_edits(sought, passage)
        if edits <= most:
            yield document, item, start - int(of[document]), n, edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99, samples: int = 4) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``edits``.

    A document holds an item if a passage of it turns into the item by editing (adding, dropping or changing) up to a
    share ``edits`` of the item's words; words are compared without case and punctuation. There is one row for each
    document and item, for the passage with the fewest edits. Every passage without edits is found; with edits, a
    passage has to agree with the item in ``samples`` sampled steps of one of several random walks. For each length of
    items there are as many walks as it takes to find a share ``recall`` of passages with all the edits allowed, at
    random places; passages with fewer edits are found more often.

    Items of fewer than five words, and null texts, are in no document. The benchmark is the query set: it is read to
    the driver in blocks of bounded size, and each block is searched for in all documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    leaks = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, first_word long, n_words long, edits long")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        part = sorted(part, key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
        hashes = [_word_hashes(np.frombuffer(r["text"].encode(), np.uint8), np.array([0, len(r["text"].encode())]))[0] for r in part]
        kept = [i for i, h in enumerate(hashes) if len(h) >= LEAST_WORDS]
        if not kept:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(
            Items([part[i]["item_id"] for i in kept], [hashes[i] for i in kept], edits, recall, samples))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                for texts, data, offsets in slices(batch, "text"):
                    found = list(_search(known, data, offsets))
                    if found:
                        document, item, first, n, changed = map(list, zip(*found))
                        yield pa.RecordBatch.from_arrays(
                            [texts.column(0).take(pa.array(document)), pa.array([known.ids[i] for i in item], pa.int64()),
                             *(pa.array(x, pa.int64()) for x in (first, n, changed))],
                            ["doc_id", "item_id", "first_word", "n_words", "edits"])

        leaks = leaks.union(rows.mapInArrow(run, leaks.schema))
    best = F.min(F.struct("edits", "first_word", "n_words")).alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.first_word", "best.n_words", "best.edits")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place of the passage and its edits."""
    return find_leaks(documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))
