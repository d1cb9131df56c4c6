"""Document fingerprints by SpotSigs: what follows the common words of a text tells it from others.

Common words occur all over running prose, but hardly in menus, tables and boilerplate. Each one anchors a signature:
itself and the content words after it. A fingerprint is the set of a text's signatures, so edits change it in
proportion. Everything here is an expression or join of Spark SQL, without Python on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wellspring.llm.text import documents
from wellspring.session import reliable_checkpoint

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he her his in is it not of on or she that the they this to was were which with you "
    "aber als auch auf aus das dem den der des die ein eine er es für ich im ist mit nicht sich sie sind und von war wie zu "
    "au avec ce dans de du elle en est et il la le les mais ne pas pour que qui se son sur un une "
    "con del el ella las lo los no o para pero por su una y"
).split()
CHAIN = 2
HEX = 8


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """Sorted distinct signatures of a text, as 32-bit numbers in longs.

    Words are runs of letters and digits without case. The k-th common word at word position p has p - k content words
    before it, which gives the ``chain`` content words after it by index. The start of the text is an anchor too, so a
    text with any content word has a signature.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    common = lambda w: w.isin(ANCHORS)
    content = F.filter(words, lambda w: ~common(w))
    places = F.filter(F.transform(words, lambda w, i: F.when(common(w), i)), lambda i: i.isNotNull())
    # A struct keeps the arrays evaluated once for each text.
    parts = F.array(F.struct(words.alias("words"), content.alias("content"), places.alias("places")))

    def signed(part: Column) -> Column:
        def after(anchor: Column, first: Column) -> Column:
            return F.when(F.get(part["content"], first).isNotNull(),
                          F.xxhash64(anchor, *(F.get(part["content"], first + i) for i in range(chain))).bitwiseAND(0xFFFFFFFF))

        found = F.transform(part["places"], lambda p, k: after(F.get(part["words"], p), p - k))
        return F.concat(F.array(after(F.lit(""), F.lit(0))), found)

    return F.sort_array(F.array_distinct(F.filter(F.flatten(F.transform(parts, signed)), lambda s: s.isNotNull())))


def fingerprint(signed: Column) -> Column:
    """Signatures as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(signed, lambda s: F.lower(F.lpad(F.hex(s), HEX, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(1.0)).cast("double")


def similar_documents(signed: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``a``, ``b`` of different signature sets with a likeness of ``least`` or more, and their ``likeness``.

    ``signed`` has ``doc_id`` and ``signatures``; documents with equal sets are represented by the smallest id. Sets
    are partitioned by length so that similar ones lie in the same or in neighbouring partitions. Within a partition
    they meet on one of the first signatures, of which similar sets must share one, and pairs whose lengths rule out
    the likeness are pruned before the sets are compared. Empty sets are like no other.
    """
    sets = reliable_checkpoint(signed.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("doc_id").alias("id")))
    size = F.size("signatures")
    step = F.floor(F.log(size.cast("double")) / -math.log(least) + 1e-9).cast("int")
    prefix = F.slice("signatures", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)
    keyed = sets.select("id", size.alias("n"), step.alias("part"), F.explode(prefix).alias("key"))
    other = keyed.select(F.col("id").alias("b"), F.col("n").alias("m"), F.explode(F.array(F.col("part"), F.col("part") - 1)).alias("part"), "key")
    pairs = (keyed.join(other, ["part", "key"]).where((F.col("id") != F.col("b")) & (F.col("n") >= least * F.col("m")) & (F.col("m") >= least * F.col("n")))
             .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())
    left, right = sets.select(F.col("id").alias("a"), F.col("signatures").alias("x")), sets.select(F.col("id").alias("b"), F.col("signatures").alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", likeness(F.col("x"), F.col("y")).alias("likeness"))
            .where(F.col("likeness") >= least - 1e-12))


def with_next(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``doc_id`` and ``columns`` of every document, and as ``next_<name>`` those of the document with the next smaller id.

    After the smallest id comes the largest. Ids are cut into ranges of about equal size, and each range is a window.
    The document that follows the last one of a range joins it as a guest, so texts are shuffled once and no window
    holds all rows. A null id counts as the smallest one, and rows with equal ids follow each other by text.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    bounds = docs.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or [0]
    bounds = F.split(F.lit(",".join(map(str, sorted(set(bounds))))), ",").cast("array<bigint>")
    docs = docs.withColumn("part", F.size(F.filter(bounds, lambda b: b < F.col("place"))))
    # One row for each range: its largest id follows the range above it, and the largest of all follows the lowest range.
    tops = sorted(docs.groupBy("part").agg(F.max("place")).collect())
    guests = spark.createDataFrame([(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)], "place long, part int")
    guests = docs.drop("part").join(F.broadcast(guests), "place").withColumn("guest", F.lit(True))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests).repartition("part")
    rows = rows.select("doc_id", "part", "guest", "place", "text", *(c.alias(name) for name, c in columns.items() if name != "text"))
    order = Window.partitionBy("part").orderBy("guest", F.desc("place"), "text")
    return rows.select("doc_id", "guest", *columns, *(F.lead(name).over(order).alias(f"next_{name}") for name in columns)).where("not guest").drop("guest")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How well fingerprints tell an edited copy from another text.

    The second half of each document is overwritten with the start of the next document. The fingerprint should stay
    close to that of the edited text, and far from that of the next document.
    """
    text = F.coalesce("text", F.lit(""))
    rows = with_next(documents(spark, root).withColumn("text", text), {"text": F.col("text"), "signed": signatures(F.col("text"))})
    n_chars, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "signed", "next_signed")
    rows = rows.select("*", signatures(F.col("edited")).alias("edited_signed"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("signed")).alias("fingerprint"),
                       fingerprint(F.col("edited_signed")).alias("edited_fingerprint"),
                       likeness(F.col("signed"), F.col("edited_signed")).alias("near_edited"),
                       likeness(F.col("signed"), F.col("next_signed")).alias("near_next"))
