"""Substring deduplication over words: passages that recur anywhere in the corpus are cut out of every document.

Documents are gathered into shards. A search over the whole corpus confirms which passages recur, and names each of
them once for every shard that holds it. Each shard compiles its passages into an Aho-Corasick automaton and streams its
documents through it, which locates all occurrences; so copies within a shard are never shuffled, and the work grows
with the corpus, not with the corpus times the passages.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellspring.llm.repeats import repeated_windows
from wellspring.llm.text import documents, slices, unpacked, word_hashes, words
from wellspring.session import checkpoint_root

PASSAGE_WORDS = 35
ANCHOR_WORDS = 12
SHARD_BYTES = 1 << 20
#: Phrases in one automaton; a shard with more of them takes several. Their words have to fit into Unicode.
PHRASES = 40_000
#: Phrases compared with passages at a time.
COMPARED = 1 << 16


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of a slice as hashes."""
    starts, ends, of = words(data, offsets)
    return word_hashes(data, starts, ends), of


def gathered(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Documents as shards: ``doc_id``, a random number, and ``text``, the texts of about ``shard_bytes`` of documents.

    A word that occurs nowhere else ends each text: a zero byte, the shard's mark, the text's number and its ``doc_id``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in slices(batch, "text", shard_bytes):
                mark = uuid.uuid4()
                ids, texts = rows.column(0).to_pylist(), rows.column(1).to_pylist()
                text = " ".join(f"{t} \0{mark.hex}:{n}:{'' if i is None else i}" for n, (i, t) in enumerate(zip(ids, texts)))
                yield pa.RecordBatch.from_arrays([pa.array([mark.int >> 65]), pa.array([text])], ["doc_id", "text"])

    return docs.mapInArrow(run, "doc_id long, text string")


def _as_text(symbols: np.ndarray, vocabulary: np.ndarray) -> str:
    """Words as characters, for the automaton; those outside the vocabulary are zero."""
    found = np.minimum(np.searchsorted(vocabulary, symbols), len(vocabulary) - 1)
    codes = np.where(vocabulary[found] == symbols, found + 1, 0)
    return (codes + 0x800 * (codes >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")


def _equal_words(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, reach: int, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, up to ``room`` and ``reach``, in the direction of ``step``."""
    away = np.arange(reach)
    last = len(symbols) - 1
    same = symbols[np.clip(a[:, None] + step * away, 0, last)] == symbols[np.clip(b[:, None] + step * away, 0, last)]
    return np.logical_and.accumulate(same & (away < room[:, None]), axis=1).sum(axis=1)


def occurrences(symbols: np.ndarray, first: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that also lies in one of the passages [first, end) of ``symbols``.

    Passages are cut into phrases of half a window, rounded up, so every window of a passage holds a whole phrase. The
    automaton finds the phrases; where the words beside one go on like the passage for a whole window, they count.
    """
    size = (length + 1) // 2
    count = (end - first) // size
    passage = np.repeat(np.arange(len(first)), count)
    phrases = first[passage] + size * (np.arange(len(passage)) - np.repeat(np.cumsum(count) - count, count))
    steps = np.zeros(len(symbols) + 1, np.int64)
    for block in range(0, len(phrases), PHRASES):
        at, of = phrases[block:block + PHRASES], passage[block:block + PHRASES]
        vocabulary = np.unique(symbols[at[:, None] + np.arange(size)])
        text = _as_text(symbols, vocabulary)
        automaton, numbers = ahocorasick.Automaton(ahocorasick.STORE_INTS), {}
        number = np.array([numbers.setdefault(text[i:i + size], len(numbers)) for i in at.tolist()])
        for phrase, i in numbers.items():
            automaton.add_word(phrase, i)
        automaton.make_automaton()
        order, bounds = np.argsort(number, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(number))])
        hits = np.array(list(automaton.iter(text)), np.int64).reshape(-1, 2)
        place, number = hits[:, 0] - size + 1, hits[:, 1]
        # A phrase may stand in several passages: each hit is compared with all of them, some at a time.
        upto = np.cumsum(bounds[number + 1] - bounds[number])
        for low in range(0, int(upto[-1]) if len(upto) else 0, COMPARED):
            pair = np.arange(low, min(low + COMPARED, upto[-1]))
            hit = np.searchsorted(upto, pair, "right")
            source = order[bounds[number[hit] + 1] - (upto[hit] - pair)]
            a, b = place[hit], at[source]
            before = _equal_words(symbols, a - 1, b - 1, np.minimum(a, b - first[of[source]]), length - size, -1)
            room = np.minimum(len(symbols) - a, end[of[source]] - b) - size
            after = _equal_words(symbols, a + size, b + size, room, length - size, 1)
            whole = before + size + after >= length
            np.add.at(steps, (a - before)[whole], 1)
            np.add.at(steps, (a + size + after)[whole], -1)
    return np.cumsum(steps[:-1]) > 0


def without_repeated_phrases(docs: DataFrame, passage_words: int = PASSAGE_WORDS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every document without the words that lie in a passage which also starts anywhere else.

    A passage is ``passage_words`` consecutive words of one document, equal to the letter; white space between them
    does not matter. Returns ``doc_id``, ``kept_text`` (the other words, joined by one space), ``n_words`` and
    ``n_removed``, one row for each row of ``docs``. Passages are judged on the texts as they come, so all occurrences
    go, the first one included. A null text has no words. Ids may be null or repeated; rows that repeat are copies.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    folder = f"{checkpoint_root(docs.sparkSession)}/phrases-{uuid.uuid4().hex}"
    gathered(docs, shard_bytes).write.parquet(folder)
    shards = docs.sparkSession.read.parquet(folder).select(F.xxhash64("doc_id").alias("key"), "doc_id", "text")
    found = repeated_windows(shards, word_units, passage_words, min(ANCHOR_WORDS, passage_words), earlier=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in unpacked(batches) for i in range(batch.num_rows)):
            parts = row.column(1)[0].as_py().encode().split()
            gone = np.zeros(len(parts), bool)
            runs = row.column(2).flatten()
            if len(runs):
                _, data, offsets = next(slices(row, "text"))
                at, n = runs.field(0).to_numpy(), runs.field(1).to_numpy()
                gone = occurrences(word_units(data, offsets)[0], at, at + n - 1 + passage_words, passage_words)
            mark, first, kept = parts[-1][:34], 0, []
            for last in (i for i, word in enumerate(parts) if word.startswith(mark)):
                stay = np.flatnonzero(~gone[first:last]) + first
                doc_id = parts[last].rsplit(b":", 1)[1]
                kept.append((int(doc_id) if doc_id else None, b" ".join([parts[i] for i in stay]).decode(), last - first, last - first - len(stay)))
                first = last + 1
            ids, texts, sizes, removed = zip(*kept)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "kept_text", "n_words", "n_removed"])

    return found.mapInArrow(cut, "doc_id long, kept_text string, n_words long, n_removed long")


def phrase_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them recurring passages take away, and a digest of the rest."""
    return without_repeated_phrases(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
