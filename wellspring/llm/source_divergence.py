"""Audit of how the word use of sources differs: which sources of a language are far apart, and which terms set one off.

Every comparison depends on a term's counts only, so terms with equal counts form a cell. The divergence is worked out
once for each cell, and terms are looked at one by one only in the few cells that reach the report.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wellspring.llm.text import documents, slices
from wellspring.session import reliable_checkpoint

LEAST_DOCS = 3
MOST_TERMS = 200
#: Shares of a text are whole numbers of this part of it.
SCALE = 1_000_000_000
#: Terms that a task counts before it passes the counts on.
COUNTED = 300_000
#: Cells of the report up to this number are sent to every task.
BROADCAST_CELLS = 200_000

#: Letters and everything beyond ASCII make terms; all else is a space between them. A-Z become a-z.
_TERM_BYTES = bytes(c if c >= 0x80 or chr(c).islower() else c + 32 if chr(c).isupper() else 0x20 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """How often and in how many documents terms occur: ``lang``, ``source``, ``term``, ``n`` and ``n_docs``, in parts.

    A term is a run of letters A-Z, lower-cased, and characters beyond ASCII. Each task adds up what it counts, so a
    frequent term or a large source is a few rows for each task.
    """
    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, held) in counts.items():
            if terms:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(list(terms), pa.binary()).cast(pa.string()),
                     pa.array(list(terms.values()), pa.int64()), pa.array([held[t] for t in terms], pa.int64())],
                    ["lang", "source", "term", "n", "n_docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for part, data, offsets in slices(batch, "text"):
                text, offsets = data.tobytes().translate(_TERM_BYTES), offsets.tolist()
                groups = zip(part.column(1).to_pylist(), part.column(2).to_pylist())
                for group, first, end in zip(groups, offsets, offsets[1:]):
                    terms, held = counts[group]
                    found = text[first:end].split()
                    terms.update(found)
                    held.update(set(found))
                if sum(len(terms) for terms, _ in counts.values()) > COUNTED:
                    yield from rows(counts)
                    counts.clear()
        yield from rows(counts)

    texts = docs.select(F.col("text").cast("string"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    return texts.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")


def share(count: str, total: str, terms: str) -> Column:
    """A term's share of a text with ``total`` kept words, one more counted for each of the kept ``terms``; exact."""
    return F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * cast({count} + 1 as decimal(19, 0)) div nullif({total} + {terms}, 0)")


def divergence(p: str, q: str) -> Column:
    """Squared difference of two shares by the second, rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def distinctive_terms(terms: DataFrame, groups: DataFrame, most: int = MOST_TERMS) -> DataFrame:
    """The terms that set each source off from its language: ``lang``, ``source``, ``item``, ``value`` and ``rank``.

    ``terms`` has one row for each term of a source, with its counts ``n`` there and ``lang_n`` in the language. Cells of
    equal counts are ranked by value with the number of their terms added up, until ``most`` terms are reached; only
    those cells are expanded to terms, which follow in UTF-8 order where values are equal.
    """
    group = Window.partitionBy("lang", "source")
    cells = (terms.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("members")).join(groups, ["lang", "source"])
             .withColumns({"p": share("n", "total", "kept"), "q": share("lang_n", "lang_total", "kept")}).where("p > q")
             .select("lang", "source", "n", "lang_n", "members", divergence("p", "q").alias("value")))
    cells = reliable_checkpoint(cells)
    values = cells.groupBy("lang", "source", "value").agg(F.sum("members").alias("members"))
    # Each value has a term at least, so no more than ``most`` values are needed.
    values = values.withColumn("place", F.row_number().over(group.orderBy(F.desc("value")))).where(F.col("place") <= most)
    before = F.sum("members").over(group.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    values = values.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < most)
    chosen = reliable_checkpoint(cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"]).drop("members"))
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_CELLS else chosen
    rank = F.row_number().over(group.orderBy(F.desc("value"), "term"))
    return (terms.join(chosen, ["lang", "source", "n", "lang_n"]).withColumn("rank", rank).where(F.col("rank") <= most)
            .select("lang", "source", F.col("term").alias("item"), "value", "rank"))


def source_distances(kept: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """How far every two sources of a language are apart: ``lang``, ``source``, ``item`` (the other), ``value``, ``rank``.

    The value sums the divergence over all kept terms. Terms are counted in cells of two counts, one in each source.
    Only terms that both sources have are paired, after terms with equal counts in all sources became one row; how many
    terms one source has alone, or neither has, follows by subtraction.
    """
    alike = kept.groupBy("lang", "cells").agg(F.count("*").alias("members"))
    both = (alike.select("lang", "members", "cells", F.explode("cells").alias("x")).select("lang", "members", "x", F.explode("cells").alias("y"))
            .where("x.source < y.source").groupBy("lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"), F.col("x.n").alias("a_n"), F.col("y.n").alias("b_n"))
            .agg(F.sum("members").alias("members")))
    names = groups.select("lang", F.col("source").alias("a"), "kept").join(groups.select("lang", F.col("source").alias("b")), "lang").where("a < b")
    single = terms.groupBy("lang", "source", "n").agg(F.count("*").alias("members"))
    none = F.lit(0).cast("long")

    def cells(rows: DataFrame, *signed: tuple[Column, Column, Column]) -> DataFrame:
        parts = F.array(*(F.struct(a.alias("a_n"), b.alias("b_n"), n.cast("long").alias("members")) for a, b, n in signed))
        return rows.select("lang", "a", "b", F.explode(parts).alias("cell")).select("lang", "a", "b", "cell.*")

    n, a_n, b_n = F.col("members"), F.col("a_n"), F.col("b_n")
    counted = cells(names, (none, none, F.col("kept")))
    counted = counted.union(cells(both, (a_n, b_n, n), (a_n, none, -n), (none, b_n, -n), (none, none, n)))
    counted = counted.union(cells(names.join(single.withColumnRenamed("source", "a"), ["lang", "a"]), (F.col("n"), none, n), (none, none, -n)))
    counted = counted.union(cells(names.join(single.withColumnRenamed("source", "b"), ["lang", "b"]), (none, F.col("n"), n), (none, none, -n)))
    counted = counted.groupBy("lang", "a", "b", "a_n", "b_n").agg(F.sum("members").alias("members"))
    for side in ("a", "b"):
        figures = groups.select("lang", F.col("source").alias(side), F.col("total").alias(f"{side}_total"), *(["kept"] if side == "a" else []))
        counted = counted.join(figures, ["lang", side])
    shares = counted.withColumns({"p": share("a_n", "a_total", "kept"), "q": share("b_n", "b_total", "kept")})
    values = [F.coalesce(F.sum(divergence(*pq).cast("decimal(38, 0)") * n), F.lit(0)).cast("long") for pq in (("p", "q"), ("q", "p"))]
    sums = shares.groupBy("lang", "a", "b").agg(values[0].alias("there"), values[1].alias("back"))
    both_ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("there").alias("value")),
                        F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("back").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return sums.select("lang", F.explode(both_ways).alias("row")).select("lang", "row.*").withColumn("rank", rank)


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Compare the sources of each language by their terms: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has a row for every other source of the language, part ``term`` one for each of the ``most_terms``
    terms that set the source off most. A language keeps the terms that ``least_docs`` of its documents hold. Null
    texts, languages and sources count as empty ones; ids play no part, so repeated rows count as often as they occur.
    A source without terms is compared like any other, and all distances are 0 where a language keeps no term.
    """
    docs = docs.select("text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    counted = (term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
               .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    kept = (counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"),
                                                F.sort_array(F.collect_list(F.struct("source", "n"))).alias("cells"))
            .where(F.col("n_docs") >= least_docs).drop("n_docs"))
    kept = reliable_checkpoint(kept)
    terms = kept.select("lang", "term", "lang_n", F.explode("cells").alias("cell")).select("lang", "term", "lang_n", "cell.*")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = reliable_checkpoint(groups.na.fill(0, ["kept", "lang_total", "total"]))
    parts = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in
             (("pair", source_distances(kept, terms, groups)), ("term", distinctive_terms(terms, groups, most_terms)))]
    return parts[0].union(parts[1])


def divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source off."""
    return source_divergence(documents(spark, root))
