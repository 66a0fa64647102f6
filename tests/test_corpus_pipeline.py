"""The stages that turn documents into tokens."""

from __future__ import annotations

from corpus_pipeline import tokenize


def test_tokens_come_with_the_text_they_decode_to(spark):
    texts = {1: "Two  words,\nand 东京 <|endoftext|>", 2: "", 3: None}
    tokens = tokenize(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "")
    assert tokens.columns == ["doc_id", "n_tokens", "tokens", "decoded"]
    for row in tokens.collect():
        assert bytes(row["decoded"]).decode() == (texts[row["doc_id"]] or "")
        assert len(row["tokens"]) == 4 * row["n_tokens"]
