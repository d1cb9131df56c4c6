"""Token files: documents encoded by a tokenizer into flat files of unsigned integers that training jobs memory-map.

A folder holds, for each part, ``<part>.tokens`` (16- or 32-bit token ids, little-endian, document after document),
``<part>.offsets`` (64-bit: where each document starts in the part, and the part's length) and ``<part>.docs`` (64-bit
document ids). The parts' table says where each part starts in the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from wellspring.llm.text import documents
from wellspring.session import checkpoint_root, reliable_checkpoint

END_ID = 1
PARTS = "part long, file string, n_docs long, n_tokens long, width int"
#: Words and pieces that a task remembers; beyond that it starts anew.
REMEMBERED = 300_000
SPLIT = " "


class _Pieces(dict):
    """Token ids, as bytes, of the pieces that a tokenizer splits text into, looked up in its model once."""

    def __init__(self, model, width: int) -> None:
        super().__init__()
        self.model, self.width = model, width

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED // 2:
            self.clear()
        self[piece] = encoded = b"".join([t.id.to_bytes(self.width, "little") for t in self.model.tokenize(piece)])
        return encoded


class _Letters(dict):
    """What a tokenizer makes of each letter inside a run of letters; ``SPLIT`` if it takes the run apart there."""

    def __init__(self, split) -> None:
        super().__init__()
        self.split = split

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        around, alone = self.split(f"a{letter}A{letter}{letter}a"), self.split(letter)
        self[code] = alone[0][0] if len(around) == len(alone) == 1 else SPLIT
        return self[code]


class WordEncoder(dict):
    """Token ids of words as bytes, for tokenizers in which no token spans white space.

    Such a tokenizer encodes a text as it encodes its words, so each word is encoded once. Whatever contains an added
    token goes to the tokenizer as it is.

    Most new words are letters, perhaps with a punctuation mark behind them. Where the tokenizer keeps runs of letters
    whole, ``letters`` maps each as it does, and ``marks`` are the marks that it splits from letters before them; these
    words then take neither its normalizer nor its splitting patterns.
    """

    def __init__(self, tokenizer: Tokenizer, width: int) -> None:
        super().__init__()
        self.tokenizer, self.type = tokenizer, np.dtype(f"<u{width}")
        self.pieces = _Pieces(tokenizer.model, width)
        added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.letters = _Letters(self._split)
        self.marks = {c for c in string.punctuation if not any(c in token for token in added)
                      and [piece for piece, _ in self._split(f"a{c}")] == [self.letters[ord("a")], c]}
        self.plain = not any(token.isalpha() or token[:-1].isalpha() for token in added)

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        mark = text[-1] if text[-1] in self.marks else ""
        run = text[:-1] if mark else text
        if self.plain and run.isalpha() and unicodedata.is_normalized("NFC", run):
            piece = run.translate(self.letters)
        else:
            piece = SPLIT
        if SPLIT not in piece:
            encoded = self.pieces[piece] + self.pieces[mark]
        elif self.added.search(text):
            encoded = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()
        else:
            encoded = b"".join([self.pieces[piece] for piece, _ in self._split(text)])
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = encoded
        return encoded

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


_encoders: dict[int, WordEncoder] = {}


def encoder_of(tokenizer_json: str, width: int) -> WordEncoder:
    """The encoder of this Python worker, kept for its next tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(Tokenizer.from_str(tokenizer_json), width)
    return _encoders[key]


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else os.path.abspath(uri))


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` in ascending ``doc_id`` order into files below ``folder``; returns one row for each part.

    ``folder`` has to be shared by all executors. The tokenizer must drop white space, see :class:`WordEncoder`.
    ``end_id`` follows each document. A null text is empty; a null id comes first and is stored as the smallest long;
    rows with equal ids follow by text. Each attempt of a task writes files of its own and the returned table names
    those of the attempt that counted, so a lost executor or a repeated task leaves nothing half-written in use. The
    columns are ``part``, ``file``, ``n_docs``, ``n_tokens``, ``width`` (bytes per id) and ``start``, the tokens of all
    earlier parts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    width = 2 if Tokenizer.from_str(content).get_vocab_size() <= 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(content)
    end = np.array([end_id], f"<u{width}").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value, width)
        part = TaskContext.get().partitionId()
        system, path = _located(folder)
        system.create_dir(path, recursive=True)
        name = f"{part:06d}-{uuid.uuid4().hex}"
        ids, offsets = [], [0]
        with system.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in batches:
                ids.append(batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy())
                for text in batch.column(1):
                    encoded = encoder.encode(text.as_py() or "")
                    out.write(encoded + end)
                    offsets.append(offsets[-1] + len(encoded) // width + 1)
        for kind, values in (("offsets", np.array(offsets, "<i8")), ("docs", np.concatenate([np.zeros(0, "<i8"), *ids]))):
            with system.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.astype("<i8").tobytes())
        row = {"part": [part], "file": [f"{folder}/{name}"], "n_docs": [len(offsets) - 1], "n_tokens": [offsets[-1]]}
        yield pa.RecordBatch.from_pydict(row | {"width": pa.array([width], pa.int32())})

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    parts = reliable_checkpoint(ordered.mapInArrow(run, PARTS))
    # One row per part: the prefix sums are small however large the corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return parts.join(F.broadcast(starts), "part")


def mapped(file: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, offsets and document ids of one part; memory-mapped where the folder is a local or mounted one."""
    arrays = []
    for kind, dtype in (("tokens", f"<u{width}"), ("offsets", "<i8"), ("docs", "<i8")):
        system, path = _located(f"{file}.{kind}")
        if isinstance(system, fs.LocalFileSystem):
            arrays.append(np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype))
        else:
            with system.open_input_file(path) as f:
                arrays.append(np.frombuffer(f.read(), dtype))
    return tuple(arrays)


def token_ranges(parts: DataFrame) -> DataFrame:
    """Per document of written token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the tokens of all documents before it; the checksum is that of the ids as 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens, offsets, ids = mapped(row["file"], row["width"])
            for at in range(0, len(ids), 10_000):
                o = offsets[at:at + 10_001]
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(o[:-1].tolist(), o[1:].tolist())]
                named = ids[at:at + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(named, mask=named == np.iinfo(np.int64).min), pa.array(o[:-1] + row["start"]),
                     pa.array(np.diff(o)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files below the cluster's shared folder and read the range of every document back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_ranges(write_tokens(docs, tokenizer_file, f"{checkpoint_root(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Token range and checksum of every document, read back from its token files."""
    return encode_documents(documents(spark, root))
