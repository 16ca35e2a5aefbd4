"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import pytest

from cadenza.llm import ranked_search
from cadenza.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _expected(docs, queries, size):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for query in {q for q, _ in queries if q is not None}:
        terms = {t for q, text in queries if q == query for t in _terms(text)}
        scored = []
        for i, c in counts:
            m = 50 + (50 * c.total() * n) // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score > 0 and i is not None:
                scored.append((-score, i))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:size], 1)]
    return sorted(rows)


def _check(spark, scratch, docs, queries, size):
    found = rank_documents(
        spark.createDataFrame([(*d, "x", 0) for d in docs], "id long, text string, terms string, length int"),
        spark.createDataFrame([(*q, 0) for q in queries], "query long, text string, rank int"),
        scratch,
        size,
    )
    assert sorted(map(tuple, found.collect())) == _expected(docs, queries, size)


@pytest.mark.parametrize("group_terms", [500_000, 40])
def test_equals_scores_of_all_documents(spark, scratch, monkeypatch, group_terms):
    monkeypatch.setattr(ranked_search, "MAX_GROUP_TERMS", group_terms)
    pick = random.Random(4)
    words = [f"W{i}" if i % 3 else f"é{i}É" for i in range(200)]
    odds = [1 / (i + 1) for i in range(200)]
    text = lambda n: ", ".join(pick.choices(words, odds, k=n))
    docs = [(i, text(pick.choice([1, 5, 40, 400]))) for i in range(600)]
    docs += [(i, docs[7][1]) for i in range(600, 700)]
    _check(spark, scratch, docs, [(i, text(12)) for i in range(9)] + [(20, docs[7][1])], 10)


def test_odd_rows(spark, scratch):
    docs = [(1, None), (2, ""), (3, "--- ?"), (4, "one two"), (4, "one two"), (None, "one two"), (5, "one " * 100_000), (6, "three")]
    queries = [(1, "One, TWO"), (2, None), (3, ""), (4, "absent"), (None, "one"), (5, "two"), (5, "three")]
    _check(spark, scratch, docs, queries, 50)


@pytest.mark.parametrize(("docs", "queries"), [([], [(1, "one")]), ([(1, "one")], []), ([(1, None)], [(1, "one")])])
def test_empty_tables(spark, scratch, docs, queries):
    _check(spark, scratch, docs, queries, 5)
