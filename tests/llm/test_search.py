"""Ranked search against scoring every document.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from webtide.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    found = {i: Counter(terms(t)) for i, t in docs}
    n_docs, total = sum(map(bool, found.values())), sum(sum(c.values()) for c in found.values())
    held = Counter(t for c in found.values() for t in c)
    out = set()
    for item, text in set(items):
        scores = []
        for i, counts in found.items():
            n = sum(counts.values())
            m = 75 + 25 * n * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms(text) if t in counts
            )
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def corpus(seed=1, n=700):
    draw = random.Random(seed)
    words = [f"w{int(draw.paretovariate(0.7)) % 900}" for _ in range(20_000)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 8, 60, 200]))) for _ in range(n)]
    odd = [None, "", " \n", "?!", "Été Été-été X9", "w1 " * 5000, texts[0], texts[0], texts[1].upper()]
    return list(enumerate(texts + odd)), [(i, texts[i * 7][:200]) for i in range(25)] + [(90, None), (91, "été x9 W1 w1"), (91, "w2"), (92, "nothing alike")]


def test_search_matches_scoring_everything(spark):
    docs, items = corpus()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, rank string, score int").repartition(3)
    queries = spark.createDataFrame([(i, t, 5) for i, t in items + items[:3]], "item_id long, text string, doc_id int")
    got = search.search_documents(table, queries, k=12)
    assert {tuple(r) for r in got.collect()} == ranked(docs, items, 12)


def test_blocks_of_queries_change_nothing(spark, monkeypatch):
    docs, items = corpus(2, 200)
    monkeypatch.setattr(search, "QUERY_BYTES", 1500)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert {tuple(r) for r in got.collect()} == ranked(docs, items, 3)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search_documents(empty, items).count() == 0
    assert search.search_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), items.limit(0)).count() == 0


def test_bounds_hold_and_leave_out_subtrees():
    draw = np.random.default_rng(3)
    # Groups of documents about different things, as rows of whole numbers.
    x = np.concatenate([draw.integers(0, 10**9, (200, 400)) * (draw.random((200, 400)) < 0.05) * (np.arange(400) // 40 == g) for g in range(10)]).astype(float)
    tree = search.build_tree(x)
    queries = search.Queries(np.arange(400, dtype=np.uint64), [np.arange(g * 40, g * 40 + 12) for g in range(10)], [np.ones(12, np.int64)] * 10)
    counts = np.zeros((10, 400))
    for row, t in zip(counts, queries.terms):
        row[t] = 1
    bounds, scores = search.score_bounds(tree, counts), counts @ x.T
    for i, (a, b) in enumerate(zip(tree.first, tree.end)):
        assert (scores[:, tree.rows[a:b]].max(axis=1) <= bounds[:, i]).all()
    bests = [search.Best(5) for _ in range(10)]
    scored = search.search_tree(tree, x, np.arange(len(x)), queries, bests)
    assert scored < 0.5 * 10 * (len(bounds[0]) + 1) / 2
    for q, best in enumerate(bests):
        assert sorted(s for s, _ in best.heap) == sorted(scores[q])[-5:]
