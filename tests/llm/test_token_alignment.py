"""Token alignment against comparing the byte ranges of all tokens."""

import hashlib
import json
import os
import random
import uuid
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wellspring.llm.token_alignment import align_tokens, alignment_summary, byte_letters, byte_level, walk

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "a", "Hello  world", " leading", "tab\tand\nline", "naïve café 中文字 \U0001F600\U0001F680", "x▁y", "<|endoftext|> <s> <unk> <0x41>",
         "\0 zero", "é ﬁ ①", "1234567890 " * 30, "ab" * 3000]


def aligned_by_ranges(text, a, b):
    """Token ids of both sides, links as positions, and groups as ids, or None for a text without tokens."""
    a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    letters = byte_letters()
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    a_at, b_at = (np.cumsum([0, *map(len, x)]).tolist() for x in (a_bytes, b_bytes))
    links = [(i, j) for i in range(len(a_ids)) for j in range(len(b_ids)) if a_at[i] < b_at[j + 1] and b_at[j] < a_at[i + 1]]
    cuts = sorted(set(a_at) & set(b_at))
    groups = [([i for i, at in zip(a_ids, a_at) if x <= at < y], [i for i, at in zip(b_ids, b_at) if x <= at < y]) for x, y in zip(cuts, cuts[1:])]
    return a_ids, b_ids, links, groups


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 1 << 20])
def test_alignment_matches_byte_ranges(spark, corpus, broadcast_pairs):
    random.seed(8)
    texts = TEXTS + ["".join(random.choices("abcdeé ,.'中", k=random.randint(1, 200))) for _ in range(60)]
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    expected = [aligned_by_ranges(t, a, b) for t in texts]
    pairs = [[(x[0][i], x[1][j]) for i, j in x[2]] if x else [] for x in expected]
    counts = Counter(p for links in pairs for p in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    folder = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    align_tokens(corpus(texts), *FILES).write.parquet(folder)
    got = {r["doc_id"]: r for r in alignment_summary(spark.read.parquet(folder), broadcast_pairs).collect()}
    assert len(got) == len(texts)
    for i, (found, links) in enumerate(zip(expected, pairs)):
        a, b, _, groups = found or ([], [], [], [])
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if found else ""
        assert tuple(got[i]) == (i, len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links),
                                 sum(counts[p] for p in links), digest)


def test_walk_does_not_depend_on_lanes():
    random.seed(9)
    ends = [np.array(sorted({*random.sample(range(1, 5000), k=900), 5000})) for _ in range(2)]
    whole = walk(*ends, np.array([0]))
    for lane in (1, 7, 64):
        assert (walk(*ends, np.arange(0, len(ends[0]), lane)) == whole).all()


def test_merges_out_of_order():
    with open(FILES[0], encoding="utf-8") as f:
        content = json.load(f)
    merges = content["model"]["merges"]
    merges[0], merges[1000] = merges[1000], merges[0]
    texts = [t for t in TEXTS if t and "<" not in t]
    whole = [e.ids for e in Tokenizer.from_str(json.dumps(content)).encode_batch(texts, add_special_tokens=False)]
    assert byte_level(json.dumps(content))[0](texts) == whole


def test_no_documents_and_odd_ids(spark, corpus):
    assert align_tokens(corpus(["x"]).where("doc_id < 0"), *FILES).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "c")], "doc_id long, text string")
    assert align_tokens(rows, *FILES).count() == 3
