"""Ranked search against scores worked out one query and document at a time."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import lexical_search
from tidemark.llm.lexical_search import count_terms, rank_documents, share_sums

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def words(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(documents, items, top):
    texts = [(name, Counter(found)) for name, text in documents if (found := words(text))]
    total, length = len(texts), sum(c.total() for _, c in texts)
    out = []
    for item, text in items:
        scores = []
        for name, counts in texts:
            m = 75 + 25 * counts.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in c for _, c in texts) + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in words(text))
            if score > 0:
                scores.append((-score, name is None, name))
        out += [(item, k + 1, name, -score) for k, (score, _, name) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [1000, 3])
def test_ranking_equals_single_scores(spark, monkeypatch, limit):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", limit)
    monkeypatch.setattr(lexical_search, "_CELLS", 2000)
    rng = np.random.default_rng(0)
    vocabulary = ["The", "the", "of", "É1", "é1", "x_y", "a-b", "ñ", "42", *[f"w{k}" for k in range(30)]]

    def text(n):
        return " ".join(rng.choice(vocabulary, n, p=np.arange(39, 0, -1) / 780))

    documents = [(k, text(int(rng.integers(0, 40)))) for k in range(150)] + [(200 + k, "w1 of w2") for k in range(30)]
    documents += [(None, "w1 w1"), (300, None), (301, "..."), (302, "the " * 5000), (303, "w3"), (303, "w3")]
    items = [(k, text(12)) for k in range(8)] + [(8, "w1 w1 w1 of"), (8, "w1"), (9, None), (None, "w2 unseen"), (10, "")]
    got = rank_documents(spark.createDataFrame([(*d, "clash") for d in documents], DOCS).repartition(5),
                         spark.createDataFrame([(*i, "clash") for i in items], ITEMS), 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == ranked(documents, items, 7)


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert rank_documents(documents.where("false"), items).count() == 0
    assert rank_documents(documents, items.where("false")).count() == 0


def test_terms_of_long_texts(monkeypatch):
    monkeypatch.setattr(lexical_search, "_PIECE", 5)
    text = "One two,THREE\x00é É" * 50
    assert count_terms(text.encode()) == Counter(w.encode() for w in words(text))


def test_shared_sums_equal_separate_ones():
    rng = np.random.default_rng(1)
    queries = [Counter(rng.integers(0, 25, rng.integers(0, 30)).tolist()) for _ in range(40)]
    graph = share_sums(queries)
    table = np.zeros((graph.terms + len(graph.parts), 3), np.int64)
    table[:graph.terms] = rng.integers(0, 100, (graph.terms, 3))
    want = [sum((table[t] * n for t, n in q.items()), np.zeros(3, np.int64)) for q in queries]
    assert np.array_equal(graph.fill(table), want)
    # Sharing saves additions.
    assert sum(max(0, len(p) - 1) for p in graph.parts) < sum(max(0, q.total() - 1) for q in queries)
