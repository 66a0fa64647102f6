"""Equal rows count as copies of one document."""

from __future__ import annotations

from collections import Counter

from taxilens.llm.mixing import draw_mix, mixed_documents
from taxilens.llm.near_duplicates import drop_near_duplicates

TEXT = " ".join(f"word{i}" for i in range(30))
DOCS = "doc_id long, text string, source string, _draw string"


def test_one_row_of_a_group_stays(spark):
    rows = [(1, TEXT, "a", "x")] * 4 + [(2, TEXT + " more", "b", "x"), (3, "other", "a", "x"), (3, "other", "a", "x"), *[(None, TEXT, "a", "x")] * 2]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3))
    assert Counter(r["doc_id"] for r in kept.collect()) == {1: 1, 3: 1, None: 2}
    assert kept.columns == ["doc_id", "text", "source", "_draw"]


def test_copies_are_mixed_as_often_as_they_are_drawn(spark):
    rows = [(1, TEXT, "a", "x")] * 4 + [(i, TEXT, "ab"[i % 2], "x") for i in range(2, 20)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    drawn = Counter()
    for row in draw_mix(docs, block_words=40).collect():
        drawn[row["id"]] += len(row["draws"])
    mixed = mixed_documents(docs, block_words=40)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == +drawn
    assert drawn[1] <= 8
