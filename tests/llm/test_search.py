"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log

from taxilens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return TERM.findall(lowered)


def _expected(docs: list[tuple], queries: list[tuple]) -> list[tuple]:
    bags = [(i, Counter(_terms(text))) for i, text in docs]
    total, length = sum(1 for _, bag in bags if bag), sum(bag.total() for _, bag in bags)
    frequency = Counter(term for _, bag in bags for term in bag)
    rows = []
    for item, text in queries:
        scored = []
        for i, bag in bags:
            m = 75 + 25 * bag.total() * total // max(1, length)
            parts = (
                int(1000 * log((2 * total + 2) / (2 * frequency[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t in _terms(text)
                if bag[t]
            )
            scored.append((-sum(parts), i))
        best = [(score, i) for score, i in sorted(scored) if score < 0][: search.BEST]
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(rows)


def _words(pick: random.Random, n: int) -> str:
    vocabulary = [f"{a}{b}" for a in "abcdefgh" for b in ("", "é", "1", "st", "Nd", "日")]
    return " ".join(vocabulary[min(int(pick.expovariate(0.12)), len(vocabulary) - 1)] for _ in range(n))


def test_ranks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "TREE_DOCUMENTS", 200)
    monkeypatch.setattr(search, "LEAF_DOCUMENTS", 8)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 7)
    pick = random.Random(3)
    texts = [_words(pick, pick.choice([1, 5, 20, 60])) for _ in range(900)]
    odd = [None, "", ". ,", "A" * 5000, "ab-cd_ef", "É é", *[texts[0]] * 150, texts[1] + " " + texts[2], "bst " * 3000]
    docs = list(enumerate(texts + odd))
    pick.shuffle(docs)
    queries = [(i, _words(pick, pick.choice([2, 10, 30]))) for i in range(15)]
    queries += [(90, None), (91, "!"), (92, texts[0]), (93, texts[0] + " " + texts[0]), (94, "unheardof"), (95, "É a" * 40)]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = search.rank_documents(docs_df, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == _expected(docs, queries)


def test_nothing_to_search_or_to_ask(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(empty, items).isEmpty()
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert search.rank_documents(docs, items.limit(0)).isEmpty()
    # Equal query ids are separate queries.
    assert search.rank_documents(docs, items.unionByName(items)).count() == 2
