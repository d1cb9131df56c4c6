"""Divergence of sources against a direct calculation over all terms, with plain Python numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from wellspring.llm.source_divergence import source_divergence


def audit(rows, least_docs, most_terms):
    """``rows`` of text, language and source, compared term by term."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    result = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p = {source: shares(c) for source, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source, own in p.items():
            far = [(-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in p.items() if other != source]
            apart = [(-((own[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if groups[source][t] and own[t] > whole[t]]
            for part, found in (("pair", far), ("term", apart)):
                found = sorted(found, key=lambda x: (x[0], x[1].encode()))[:most_terms if part == "term" else None]
                result |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize("least_docs, most_terms", [(3, 200), (1, 5), (1000, 5)])
def test_divergence_matches_a_direct_calculation(spark, least_docs, most_terms):
    random.seed(3)
    words = ["".join(random.choices("aBcdeéß中", k=random.randint(1, 3))) for _ in range(300)]
    rows = [(" ".join(random.choices(words[k % 5 * 20:], k=random.randint(0, 60))), random.choice(["en", "de", None]),
             random.choice(["a", "a", "a", "é", "Z", None])) for k in range(300)]
    rows += [(None, "en", "silent"), ("", "xx", "a"), ("x-1_y\0Z \U0001F600", "xx", "b"), ("lonely " * 5000, "en", "a")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n long, term int")
    got = source_divergence(docs, least_docs, most_terms).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == audit(rows, least_docs, most_terms)


def test_no_documents(corpus):
    assert source_divergence(corpus(["x"]).where("doc_id < 0")).count() == 0
