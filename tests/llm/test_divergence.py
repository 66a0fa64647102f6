"""Divergence of sources against a count over all terms, without cells."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from taxilens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows: list[tuple], least: int, listed: int) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, held in documents.items():
        kept = [t for t, n in held.items() if n >= least]
        groups = {s: c for (other, s), c in counts.items() if other == lang}
        whole = sum(groups.values(), Counter())

        def share(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        shares, common = {s: share(c) for s, c in groups.items()}, share(whole)
        for source, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), s) for s, q in shares.items() if s != source]
            terms = [(common[t] - p[t], t) for t in kept if groups[source][t] and p[t] > common[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:listed])):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_equals_count_over_all_terms(spark, monkeypatch):
    for name, value in (("LEAST_DOCUMENTS", 4), ("LISTED_TERMS", 6), ("MATRIX_CELLS", 64)):
        monkeypatch.setattr(divergence, name, value)
    pick = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "abcdefghij" for b in ("", "é", "Ñ", "st", "\U0001f600", "￿", "Q")]
    texts = [" ".join(pick.choices(vocabulary, weights=range(70, 0, -1), k=pick.choice([0, 3, 15, 40]))) for _ in range(300)]
    rows = [(t, pick.choice([None, "", "en", "fr"]), pick.choice([None, "s1", "s2", "é", "z"])) for t in texts]
    rows += [(None, "xx", "a"), ("rare words", "xx", "b"), ("", "xx", None), ("a1b2 a " * 2000, "en", "long"), *[("same text", "fr", "s1")] * 9]
    df = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    found = divergence.rank_divergence(df)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 4, 6)


def test_no_documents(spark):
    assert divergence.rank_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()


def test_shares_stay_exact_beyond_64_bits(spark):
    counts, total = [0, 7, 10**12 + 3, 3 * 10**12], 4 * 10**12 + 11
    expected = [1 + 10**9 * (n + 5) // (total + 5 * 4) for n in counts]
    assert divergence._exact_shares(np.array([counts]).T, np.array([total + 20])).ravel().tolist() == expected
    rows = spark.createDataFrame([(n, total, 4) for n in counts], "n long, total long, n_kept long")
    assert [r[0] for r in rows.select(divergence._share("n", "total")).collect()] == expected
