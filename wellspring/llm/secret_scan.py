"""Secret scan: credentials in texts, found by their shape and, beyond that, by how random their characters are.

Everything here is an expression or aggregate of Spark SQL, so the scan runs without Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wellspring.llm.text import documents

#: Kinds in report order: pattern, the group whose length counts, and its least length.
SHAPES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
#: Strings that the character models judge, and what keeps numbers and words out of them.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
MIXED = r"(?s)^(?=.*[0-9])(?=.*[A-Za-z])"
#: A string is reported if it is this many times (as a logarithm) likelier to be random than to be an identifier.
EVIDENCE = math.log(1e6)
CODES = 128
#: Items of an array that :func:`running` takes at a time.
BLOCK = 256


def running(items: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item of an array, where ``step`` takes the state before it and the item.

    A growing array is copied for every item that joins it, so items are taken in blocks, which keeps long arrays fast.
    """
    last = lambda states: F.element_at(states, -1)
    blocks = F.transform(F.array(items), lambda own: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(own), F.lit(BLOCK)), lambda i: i < F.size(own)), lambda i: F.slice(own, i + 1, F.lit(BLOCK))))[0]

    def within(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(zero), lambda states, block: F.concat(states, F.array(F.aggregate(block, last(states), step))))
        states = F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda block, state: F.slice(
            F.aggregate(block, F.array(state), lambda states, item: F.concat(states, F.array(step(last(states), item)))), F.lit(2), F.lit(BLOCK)))
        return F.flatten(states)

    return F.transform(F.array(blocks), within)[0]


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern from left to right: an array of ``start``, ``end`` (code points, end exclusive), ``value``.

    The text between the matches tells where they lie. Texts without a match are scanned once.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.transform(whole, F.length).alias("size"), value.alias("value"))

    def placed(parts: Column) -> Column:
        ends = running(parts, F.lit(0), lambda end, part: end + part["gap"] + part["size"])
        return F.zip_with(parts, ends, lambda part, end: F.struct((end - part["size"]).alias("start"), end.alias("end"), part["value"].alias("value")))

    matches = F.filter(parts, lambda part: part["size"].isNotNull())  # text follows the last match
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.rlike(text, F.lit(pattern)), F.transform(F.array(matches), placed)[0]).otherwise(empty)


def untouched(strings: Column, spans: Column) -> Column:
    """The matches in ``strings`` that overlap none of ``spans``."""
    def item(rank: int) -> Callable[[Column], Column]:
        value = (lambda m: m["value"]) if rank else (lambda m: F.lit(None).cast("string"))
        return lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), value(m).alias("value"))

    def apart(items: Column) -> Column:
        reach = running(items, F.lit(0), lambda end, m: F.when(m["rank"] == 0, F.greatest(end, m["end"])).otherwise(end))
        follow = F.reverse(running(F.reverse(items), F.lit(2**31 - 1), lambda start, m: F.when(m["rank"] == 0, m["start"]).otherwise(start)))
        return F.filter(F.arrays_zip(items.alias("m"), reach.alias("reach"), follow.alias("follow")),
                        lambda x: (x["m"]["rank"] == 1) & (x["reach"] <= x["m"]["start"]) & (x["follow"] >= x["m"]["end"]))

    items = F.array_sort(F.concat(F.transform(spans, item(0)), F.transform(strings, item(1))))
    return F.when((F.size(strings) == 0) | (F.size(spans) == 0), strings).otherwise(F.transform(
        F.transform(F.array(items), apart)[0], lambda x: F.struct(x["m"]["start"].alias("start"), x["m"]["end"].alias("end"), x["m"]["value"].alias("value"))))


def _pairs(text: Column) -> Column:
    """Number of every pair of neighbouring characters; those beyond ASCII count as one character."""
    codes = F.transform(F.split(text, ""), lambda c: F.least(F.ascii(c), F.lit(CODES - 1)))
    n = F.greatest(F.length(text) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, F.lit(1), n), F.slice(codes, F.lit(2), n), lambda a, b: a * CODES + b)


def character_evidence(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair between random strings and ordinary identifiers.

    ``samples`` has ``value`` and ``random`` (boolean). For each class, the chance of a character after another comes
    from the pair counts, each plus a half. Rows with nulls do not count.
    """
    counts = (samples.where("value is not null and random is not null").select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("random", "pair").count().collect())  # at most 2 * 128 * 128 rows
    table = {True: [0.5] * CODES * CODES, False: [0.5] * CODES * CODES}
    for row in counts:
        table[row["random"]][row["pair"]] += row["count"]
    ratios = []
    for first in range(CODES):
        of = slice(first * CODES, (first + 1) * CODES)
        totals = {k: sum(v[of]) for k, v in table.items()}
        ratios += [math.log(a / totals[True]) - math.log(b / totals[False]) for a, b in zip(table[True][of], table[False][of])]
    return ratios


def training_samples(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """Labelled strings from about ``sample`` documents, drawn by a hash of the id.

    Identifiers are the documents' own words, joined in pairs as names, constants and paths are. Random strings
    are digests of the texts, in hexadecimal and in base 64, and the values assigned to passwords and tokens.
    """
    share = min(1.0, sample / max(1, docs.count()))
    drawn = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003) & F.col("text").isNotNull())
    words = drawn.select(F.regexp_extract_all("text", F.lit(r"[A-Za-z]{4,}"), F.lit(0)).alias("words"))

    def name(word: Column, i: Column) -> Column:
        other = F.coalesce(F.get("words", i + 1), F.lit("x"))
        return (F.when(i % 4 == 0, F.concat_ws("_", F.lower(word), F.lower(other), i % 100))
                .when(i % 4 == 1, F.concat(F.lower(word), F.initcap(other), i % 10))
                .when(i % 4 == 2, F.concat(F.lit("/"), F.lower(word), F.lit("/"), F.lower(other), F.lit("-"), i % 10))
                .otherwise(F.concat(F.upper(word), F.lit("_"), F.upper(other))))

    names = words.select(F.explode(F.transform("words", name)).alias("value"), F.lit(False).alias("random"))
    digest = F.sha2("text", 256)
    pattern, group, _ = SHAPES["assign"]
    strings = F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.base64(F.unhex(F.sha2(F.concat(digest, i.cast("string")), 256))))
    random = F.concat(F.array(digest), strings, F.regexp_extract_all("text", F.lit(pattern), F.lit(group)))
    return names.union(drawn.select(F.explode(random).alias("value"), F.lit(True).alias("random")))


def _span(match: Column, kind: str) -> Column:
    """A reported span; ``rank`` orders the kinds where two start alike."""
    rank = [*SHAPES, RANDOM].index(kind)
    return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"), F.lit(kind).alias("kind"))


def _of_shape(text: Column, kind: str) -> Column:
    pattern, group, least = SHAPES[kind]
    long_enough = F.filter(located(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return F.transform(long_enough, lambda m: _span(m, kind))


def find_secrets(docs: DataFrame, evidence: list[float]) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row: an array of ``start``, ``rank`` (of the kind), ``end``, ``kind``, in order.

    The three shapes come first; a string that none of them touches is reported as ``random`` if it mixes letters and
    digits and ``evidence`` speaks for it. A null text has no secrets.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    base = [_of_shape(F.col("text"), kind) for kind in SHAPES]
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in evidence)), ",").cast("array<double>")
    found = docs.select("doc_id", F.concat(*base).alias("base"), located(F.col("text"), CANDIDATE).alias("strings"))

    def likely(m: Column) -> Column:
        total = F.aggregate(_pairs(m["value"]), F.lit(0.0), lambda s, pair: s + F.get(ratios, pair))
        return F.rlike(m["value"], F.lit(MIXED)) & (total > EVIDENCE)

    more = F.transform(untouched(F.filter("strings", likely), F.col("base")), lambda m: _span(m, RANDOM))
    return found.select("doc_id", F.array_sort(F.concat("base", more)).alias("secrets"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = documents(spark, root)
    found = find_secrets(docs, character_evidence(training_samples(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, SHAPES), F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
