"""Exact copies against grouping by text, with groups that fill several partitions."""

import hashlib
from collections import defaultdict

import pytest

from wellspring.llm.exact_copies import exact_copies

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_copies_match_grouping_by_text(corpus, keep, best):
    opening = "the same opening of many texts, well over any number of leading bytes. "
    texts = [None, "", "É", "é", "Title", "TITLE", "title ", "x" * 300_000, "X" * 300_000, "x" * 299_999 + "y"]
    texts += ["Copied Text"] * 2000 + [opening + str(i % 700) for i in range(1400)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").translate(LOWER)].append(i)
    got = exact_copies(corpus(texts).repartition(9), keep).collect()
    expected = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert len(got) == len(texts) and set(map(tuple, got)) == expected


def test_rows_without_or_with_equal_ids(spark):
    rows = [(None, "a"), (3, "a"), (3, "A"), (None, "b"), (None, "b"), (1, None)]
    got = exact_copies(spark.createDataFrame(rows, "doc_id long, text string"), "largest").drop("text_sha256").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (3, 3, 3, True), (3, 3, 3, False), (None, 3, 3, False), (None, None, 2, True), (None, None, 2, False), (1, 1, 1, True)]))


def test_no_documents_and_unknown_rules(corpus):
    assert exact_copies(corpus(["x"]).where("doc_id < 0")).count() == 0
    with pytest.raises(ValueError, match="newest"):
        exact_copies(corpus(["x"]), "newest")
