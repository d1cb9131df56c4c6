"""Language identification: averaged embeddings of hashed subwords and a linear softmax, trained here by gradient descent."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from wellspring.llm.text import documents, mixed, slices

BUCKETS = 1 << 14
SIZES = (3, 4)
UNKNOWN = "und"
#: Texts of one language differ in topic, so beyond about this many subwords a longer text is no surer evidence.
TOPIC = 200
#: Parts of the learning texts that take turns in being judged by the others.
FOLDS = 5

#: Lower-cases A-Z and turns every other ASCII character but the letters into a space, so subwords see word ends.
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)]


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the subword that starts at each byte, for each subword length in bytes."""
    folded = _FOLD[data]
    found = []
    for size in SIZES:
        packed = np.zeros(max(0, len(folded) - size + 1), np.uint64)
        for i in range(size):
            packed = packed << np.uint64(8) | folded[i:len(folded) - size + 1 + i]
        found.append((mixed(packed + np.uint64(size)) >> np.uint64(50)).astype(np.int32))
    return found


def _means(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean row of ``table`` over the subwords of each document, zero where it has none, and their number."""
    total, count = np.zeros((len(offsets) - 1, table.shape[1])), np.zeros(len(offsets) - 1)
    for size, buckets in zip(SIZES, subwords(data)):
        ends = np.maximum(offsets[1:] - size + 1, offsets[:-1])
        bounds = np.stack([offsets[:-1], ends], 1)
        full = np.flatnonzero(bounds[:, 1] > bounds[:, 0])
        if len(full):
            rows = np.concatenate([table[buckets], np.zeros((1, table.shape[1]), table.dtype)])
            total[full] += np.add.reduceat(rows, bounds[full].ravel(), axis=0)[::2]
            count[full] += np.diff(bounds[full])[:, 0]
    return total / np.maximum(count, 1)[:, None], count


@dataclass
class LanguageModel:
    """``logits`` holds the embedding table times the softmax weights: averaging and the linear layer commute.

    ``familiar`` holds how common each subword is in each language, as a logarithm, and ``usual`` its mean over texts of
    that language. Both look at one language alone, so they tell a foreign text however few languages are known.
    """

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    familiar: np.ndarray
    usual: np.ndarray
    sharpness: float = 1.0
    threshold: float = -np.inf

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages for each text, and whether it is too unlike the likeliest one."""
        means, count = _means(np.concatenate([self.logits, self.familiar], axis=1), data, offsets)
        p = _softmax(self.sharpness * (means[:, :len(self.languages)] + self.bias))
        return p, self.likeness(means[:, len(self.languages):], count, p.argmax(axis=1)) < self.threshold

    def likeness(self, familiar: np.ndarray, count: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How far the subwords of texts are more common in their ``language`` than usual, in units of chance."""
        return (familiar[np.arange(len(language)), language] - self.usual[language]) / np.sqrt(1 / np.maximum(count, 1) + 1 / TOPIC)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _familiar(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How common each subword is in each language, as a logarithm, and what a text of the language has on average."""
    common = common / np.maximum(common.sum(axis=0), 1e-9)
    familiar = np.log(common * BUCKETS + 0.01).astype(np.float32)
    return familiar, (common * familiar).sum(axis=0)


def _counts(docs: DataFrame) -> DataFrame:
    """Every document as its distinct subword buckets and their share, with its language and number of subwords."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                buckets, shares, sizes = [], [], []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    ids, n = np.unique(np.concatenate(subwords(data[a:b])), return_counts=True)
                    buckets.append(ids.astype(np.int32).tobytes())
                    shares.append((n / max(1, n.sum())).astype(np.float32).tobytes())
                    sizes.append(int(n.sum()))
                yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary()),
                                                  pa.array(sizes, pa.int64())], ["lang", "buckets", "shares", "size"])

    return docs.select("text", "lang").mapInArrow(run, "lang string, buckets binary, shares binary, size long")


def train(labelled: DataFrame, sample: int = 500, dimensions: int = 16, epochs: int = 8, rate: float = 20.0,
          missed: float = 0.001, seed: int = 0) -> LanguageModel | None:
    """Fit a model to the columns ``text`` and ``lang``; None if no row has both.

    It learns from about ``sample`` whole texts of each language, drawn by a hash of the text, so memory on the driver
    is bounded and reruns agree. A fifth of them sets how sharply scores fall off. All of them, each compared with the
    others, set how unlike the predicted language a text may be before it is rejected, so that about a share ``missed`` of
    the right predictions is lost. With too few texts to calibrate, no text with letters is rejected.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    chance = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    share = F.element_at(F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample / r["count"])))), F.col("lang"))
    rows = sorted(_counts(labelled.where(chance < share)).collect(), key=lambda r: (r["lang"], r["buckets"]))
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return None
    classes = np.array([languages.index(r["lang"]) for r in rows])
    buckets = [np.frombuffer(r["buckets"], np.int32) for r in rows]
    shares = [np.frombuffer(r["shares"], np.float32) for r in rows]
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    held, learn = order[:len(rows) // 5], order[len(rows) // 5:]
    table = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    weights += random.normal(0, 0.1, weights.shape)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learn):
            x = shares[i] @ table[buckets[i]]
            wrong = _softmax((x @ weights + bias)[None])[0]
            wrong[classes[i]] -= 1
            back = weights @ wrong
            weights -= 0.05 * step * np.outer(x, wrong)
            bias -= 0.001 * step * wrong
            table[buckets[i]] -= step * np.outer(shares[i], back)
    # Each fold's subwords on their own, so that texts can be compared with the texts of all other folds.
    common = np.zeros((FOLDS, BUCKETS, len(languages)), np.float32)
    fold = np.empty(len(rows), np.int64)
    fold[order] = np.arange(len(rows)) % FOLDS
    for i in range(len(rows)):
        common[fold[i], buckets[i], classes[i]] += shares[i]
    familiar, usual = _familiar(common.sum(axis=0))
    model = LanguageModel(languages, (table @ weights).astype(np.float32), bias, familiar, usual)
    if len(held):
        raw = np.stack([shares[i] @ model.logits[buckets[i]] + bias for i in held])
        rows_, right = np.arange(len(held)), classes[held]
        loss = {s: -np.log(_softmax(s * raw)[rows_, right] + 1e-12).mean() for s in (0.25, 0.5, 1, 2, 4, 8)}
        model.sharpness = float(min(loss, key=loss.get))
    if len(rows) >= 2 * FOLDS:
        likeness = np.empty(len(rows))
        for left_out in range(FOLDS):
            own = np.flatnonzero(fold == left_out)
            other, expected = _familiar(common.sum(axis=0) - common[left_out])
            means = np.stack([shares[i] @ other[buckets[i]] for i in own])
            likeness[own] = replace(model, usual=expected).likeness(means, np.array([rows[i]["size"] for i in own]), classes[own])
        # A sample seldom shows its lowest values, so the tail of a normal distribution counts, too.
        tail = likeness.mean() + NormalDist().inv_cdf(missed) * likeness.std()
        model.threshold = float(min(np.quantile(likeness, missed), tail))
    return model


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``; the text alone decides.

    A text that is null or has no letter, and any text if there is no model, is ``und`` with score 0 and rejected.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")
    schema = docs.schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, data, offsets in slices(batch, "_text"):
                if model:
                    p, foreign = model.judge(data, offsets)
                    best, score = [model.languages[i] for i in p.argmax(axis=1)], p.max(axis=1)
                else:
                    best, score, foreign = [UNKNOWN] * rows.num_rows, np.zeros(rows.num_rows), np.ones(rows.num_rows, bool)
                kept = rows.select([n for n in rows.schema.names if n != "_text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(best, pa.string()), pa.array(score, pa.float64()),
                                                  pa.array(foreign)], [*kept.schema.names, "_best", "_score", "_foreign"])

    known: Column = F.coalesce(F.col("_lettered"), F.lit(False)) & F.lit(model is not None)
    columns = [F.struct(*(docs[c] for c in docs.columns)).alias("_row"), F.rlike("text", F.lit(r"\p{L}")).alias("_lettered"),
               F.col("text").cast("string").alias("_text")]
    out = StructType().add("_row", schema).add("_lettered", BooleanType()).add("_best", StringType()).add("_score", DoubleType()).add("_foreign", BooleanType())
    found = docs.select(*columns).mapInArrow(run, out)
    score = F.when(known, F.col("_score")).otherwise(0.0)
    return found.select("_row.*", F.when(known, F.col("_best")).otherwise(UNKNOWN).alias("lang_pred"), score.alias("lang_score"),
                        (~known | F.col("_foreign")).alias("lang_rejected"))


def held_out(doc_id) -> Column:
    """Whether a document is kept from training: the checksum of its id is 2 modulo 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that learns from three quarters of the labelled ones."""
    docs = documents(spark, root)
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
