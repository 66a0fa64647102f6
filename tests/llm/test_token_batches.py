"""Encoded texts leave a task in pieces of bounded size."""

from __future__ import annotations

import pyarrow as pa

from taxilens.llm.byte_bpe import encode_documents


def test_results_are_handed_on_before_a_batch_ends(spark, monkeypatch):
    docs = spark.createDataFrame([(0, "")], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, encode, schema: encode)
    text = "a b " * 100_000
    batch = pa.RecordBatch.from_pydict({"id": list(range(6)), "text": [text] * 6})
    parts = list(encode_documents(docs)(iter([batch])))
    assert [n for part in parts for n in part.column("id").to_pylist()] == list(range(6))
    decoded = [part.column("decoded").to_pylist() for part in parts]
    assert all(data == text.encode() for part in decoded for data in part)
    assert max(sum(map(len, part)) for part in decoded) <= 3 * len(text)
