"""Alignment of two tokenizers over the same documents: which tokens overlap, and where both start a new one.

Both encode a text into tokens that stand for its bytes, so the ends of the tokens lie on one line. Two pointers walk
along it, one over the tokens of each side; every step is a link between the tokens pointed at, and moves the pointer
whose token ends first, or both, where the texts so far are the same: a cut between groups of tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from wellspring.llm.text import documents, slices
from wellspring.session import checkpoint_root, reliable_checkpoint

#: Tokens that one lane of the lockstep walk covers; a document has as many lanes as it needs.
LANE_TOKENS = 64
#: Linked pairs whose counts are sent to every task, the most frequent ones first; the rest are joined.
BROADCAST_PAIRS = 1 << 21
#: How the splitting rule of byte-level tokenizers reads as a pattern.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

Encode = Callable[[list[str]], list[list[int]]]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_level(tokenizer_json: str) -> tuple[Encode, list[bytes]]:
    """Encoder and token bytes of a byte-level BPE; special tokens inside texts are plain text.

    Where merges are numbered in order, as usual, the ranks of the tokens say all, and the faster library applies them.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    letters, content = byte_letters(), json.loads(tokenizer_json)
    special = {t["content"] for t in content["added_tokens"]}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    table = [t.encode() if t in special else bytes(letters[c] for c in t) for t in tokens]
    ranks = {token: i for i, token in enumerate(table) if tokens[i] not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"]]
    splitting = content.get("pre_tokenizer") or {}
    ranked = (merged == tokens[256:256 + len(merged)] and len(ranks) == 256 + len(merged) and not content.get("normalizer")
              and splitting.get("type") == "ByteLevel" and splitting.get("use_regex", True) and not splitting.get("add_prefix_space"))
    if ranked:
        encoding = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(t) for t in texts], table
    return lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)], table


def pieces(model: bytes) -> tuple[Encode, list[bytes]]:
    """Encoder and token bytes of a sentencepiece model, which puts a space before the text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    table = [bytes([int(n[1:-1], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return lambda texts: processor.encode(texts, num_threads=1), table


_tokenizers: dict[str, tuple] = {}


def _loaded(key: str, a_file: str, b_file: bytes) -> tuple:
    """Both tokenizers with the lengths of their tokens, kept by a Python worker for its next tasks."""
    if key not in _tokenizers:
        _tokenizers.clear()
        sides = [byte_level(a_file), pieces(b_file)]
        _tokenizers[key] = tuple((encode, table, np.array([len(t) for t in table])) for encode, table in sides)
    return _tokenizers[key]


def walk(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which side's token ends at each link: ``A_ENDS``, ``B_ENDS`` or ``BOTH_END``, for all documents in order.

    ``a_ends`` and ``b_ends`` are the ends of all tokens on the line of bytes; lanes start at the A tokens ``starts``. One
    vector for each side holds the pointers of all lanes, which advance together; finished lanes leave the vectors.
    """
    links = np.zeros(len(a_ends) + len(b_ends), np.int8)
    stops = np.append(starts[1:], len(a_ends))
    at = np.searchsorted(b_ends, np.where(starts > 0, a_ends[starts - 1], 0), "right")
    while len(starts):
        a, b = a_ends[starts], b_ends[at]
        a_over, b_over = a <= b, b <= a
        # The pointers of a document only grow, so their sum orders its links.
        links[starts + at] = a_over + 2 * b_over
        starts, at = starts + a_over, at + b_over
        going = starts < stops
        if not going.all():
            starts, at, stops = starts[going], at[going], stops[going]
    return links


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter((i for x in lists for i in x), np.int32, offsets[-1]), offsets


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The numbers of each document as the bytes of one value."""
    places = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(values))])


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Tokens of every document by a byte-level BPE (A) and a sentencepiece model (B), and how they overlap.

    Returns ``doc_id``, ``a_ids``, ``b_ids``, ``width`` and ``links``, one row for each row of ``docs``. Ids are packed as
    little-endian unsigned integers of ``width`` bytes, links as one byte each. A link is a pair of overlapping tokens, in
    order; its number says whose token ends there (1: A, 2: B, 3: both, a cut), so the next link has the next token of that side. A space is put before each text. Texts that are null or empty, or that one of the
    tokenizers doesn't give back byte for byte, have no tokens. Other columns are ignored; ids may be null or repeated.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        files = a.read(), b.read()
    key = hashlib.sha256(files[0].encode() + files[1]).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (a_encode, a_table, a_sizes), (b_encode, b_table, b_sizes) = _loaded(key, *shared.value)
        for batch in batches:
            for rows, _, _ in slices(batch, "text"):
                texts = [" " + (t or "") for t in rows.column(1).to_pylist()]
                b_lists = b_encode([t[1:] for t in texts])
                same = [len(t) > 1 and b"".join(map(b_table.__getitem__, ids)) == t.encode() for t, ids in zip(texts, b_lists)]
                a_lists = iter(a_encode([t for t, kept in zip(texts, same) if kept]))
                a_lists = [next(a_lists) if kept else [] for kept in same]
                same = [kept and b"".join(map(a_table.__getitem__, ids)) == t.encode() for t, ids, kept in zip(texts, a_lists, same)]
                (a_ids, a_at), (b_ids, b_at) = (_flat([ids if kept else [] for ids, kept in zip(lists, same)]) for lists in (a_lists, b_lists))
                lanes = np.concatenate([np.zeros(0, np.int64), *(np.arange(x, y, LANE_TOKENS) for x, y in zip(a_at, a_at[1:]))])
                links = walk(np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids]), lanes)
                used = np.flatnonzero(links)
                width = 2 if max(len(a_table), len(b_table)) <= 1 << 16 else 4
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), _packed(a_ids.astype(f"<u{width}"), a_at), _packed(b_ids.astype(f"<u{width}"), b_at),
                     pa.array(np.full(len(rows), width, np.int32)), _packed(links[used], np.searchsorted(used, a_at + b_at))],
                    ["doc_id", "a_ids", "b_ids", "width", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, a_ids binary, b_ids binary, width int, links binary")


def _parts(rows: pa.RecordBatch, most: int = 1 << 18) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """``a_ids``, ``b_ids`` and ``links`` of runs of rows with about ``most`` links, each as numbers and offsets."""
    columns = []
    for name in ("a_ids", "b_ids", "links"):
        column = rows.column(rows.schema.get_field_index(name))
        size = 1 if name == "links" else rows.column(rows.schema.get_field_index("width"))[0].as_py()
        places = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        columns.append((np.frombuffer(column.buffers()[2] or b"", np.uint8), places, size))
    places, first = columns[2][1], 0
    while first < rows.num_rows:
        last = min(rows.num_rows, max(first + 1, int(np.searchsorted(places, places[first] + most, "right")) - 1))
        yield [(data[at[first]:at[last]].view(f"<u{size}"), (at[first:last + 1] - at[first]).astype(np.int64) // size) for data, at, size in columns]
        first = last


def _pairs(a_ids: np.ndarray, b_ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The ids that each link holds together, A's above B's 32 bits."""
    a, b = (np.cumsum(links & side != 0) - (links & side != 0) for side in (A_ENDS, B_ENDS))
    return a_ids[a].astype(np.int64) << 32 | b_ids[b]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each pair of ids together: ``pair``, ``n``, and ``best``, if no other A id has more with its B id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (a_ids, _), (b_ids, _), (links, _) in _parts(batch):
                pairs, n = np.unique(_pairs(a_ids, b_ids, links), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = aligned.select("a_ids", "b_ids", "width", "links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = reliable_checkpoint(counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, most: int) -> tuple[int, pa.Table]:
    """The pairs with at least some number of links, chosen as low as ``most`` pairs allow: that number and the pairs."""
    sizes = {r["level"]: r["n"] for r in counts.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count("*").alias("n")).collect()}
    level = max(sizes, default=-1) + 1
    while level > 0 and sum(n for at, n in sizes.items() if at >= level - 1) <= most:
        level -= 1
    return 1 << level, counts.where(F.col("n") >= 1 << level).toArrow().sort_by("pair")


def alignment_summary(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Figures of each aligned document, among them how common its links are in the whole corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose A id is the most frequent
    partner of their B id, ties included), ``count_sum`` (over its links, how many links hold the same ids) and
    ``groups_sha256``, a digest of the ids between cuts, written ``a1,a2|b1;a3|b2``; empty without tokens. ``aligned``
    has to be a written table, since it is read more than once.
    """
    counts = reliable_checkpoint(pair_counts(aligned))
    least, table = _frequent(counts, broadcast_pairs)
    known = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in table.column_names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            first = 0
            for (a_ids, a_at), (b_ids, b_at), (links, at) in _parts(batch):
                held = _pairs(a_ids, b_ids, links)
                place = np.searchsorted(pairs, held)
                place[place == len(pairs)] = 0
                hit = pairs[place] == held if len(pairs) else np.zeros(len(held), bool)
                sums = [np.concatenate([[0], np.cumsum(x)]) for x in (links == BOTH_END, hit & best[place] if len(pairs) else hit,
                                                                    np.where(hit, n[place], 0) if len(pairs) else hit.astype(np.int64))]
                per_doc = [s[at[1:]] - s[at[:-1]] for s in sums]
                missed = np.concatenate([[0], np.cumsum(~hit)])[at]
                rows = batch.slice(first, len(at) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(np.diff(a_at)), pa.array(np.diff(b_at)), pa.array(per_doc[0]), pa.array(np.diff(at)),
                     pa.array(per_doc[1]), pa.array(per_doc[2]), pa.array(_group_digests(a_ids, a_at, b_ids, b_at, links)),
                     pa.ListArray.from_arrays(pa.array(missed.astype(np.int32)), pa.array(held[~hit]))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare"])
                first += len(at) - 1

    rows = aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "a_ids", "b_ids", "width", "links").mapInArrow(
        run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, rare array<long>")
    if least == 1:
        return rows.drop("row", "rare")
    rows = reliable_checkpoint(rows)
    rare = (rows.select("row", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < least), "pair")
            .groupBy("row").agg(F.sum("n").alias("more"), F.count_if("best").alias("more_best")))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


_written: dict[bytes, np.ndarray] = {}


def _numbers(ids: np.ndarray, last: np.ndarray, end: bytes) -> np.ndarray:
    """Each id in decimal, with ``end`` behind the last of a group and a comma behind the others."""
    size = int(ids.max(initial=0)) + 1
    for mark in (b",", end):
        if len(_written.get(mark, ())) < size:
            _written[mark] = np.array([b"%d%s" % (i, mark) for i in range(size)], object)
    return np.where(last, _written[end][ids], _written[b","][ids])


def _group_digests(a_ids: np.ndarray, a_at: np.ndarray, b_ids: np.ndarray, b_at: np.ndarray, links: np.ndarray) -> list[str]:
    a_last, b_last = (links[links & side != 0] == BOTH_END for side in (A_ENDS, B_ENDS))
    text = np.empty(len(a_ids) + len(b_ids), object)
    # The ids of a group follow those of both sides before it, and B's also follow A's own ones.
    a_upto, b_upto = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (a_last, b_last))
    text[np.arange(len(a_ids)) + b_upto[np.cumsum(a_last) - a_last]] = _numbers(a_ids, a_last, b"|")
    text[np.arange(len(b_ids)) + a_upto[np.cumsum(b_last) - b_last + 1]] = _numbers(b_ids, b_last, b";")
    ends = (a_at + b_at).tolist()
    return [hashlib.sha256(b"".join(text[x:y].tolist())[:-1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Alignment figures of every document for the byte-level and the piece tokenizer in ``TOKENIZER_DIR``."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    folder = f"{checkpoint_root(spark)}/aligned-{uuid.uuid4().hex}"
    align_tokens(documents(spark, root), *files).write.option("compression", "zstd").parquet(folder)
    return alignment_summary(spark.read.parquet(folder))
