"""Packing: the ids of the pieces, joined again, are the tokenizer's ids of every whole text."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilens.llm import packing

TEXTS = [None, "", " \n\t", "one", "one", "It's é1 <|endoftext|> ÄÖ\x1fx 日本 😀", "Word, " * 3000, "x" * 5000, "a\x85b\xa0ćd"]


def _expected(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_pieces_hold_every_id_once_and_sequences_are_full(spark):
    rows = [(i, text, i) for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part long").repartition(5)
    stream = packing.token_stream(docs)
    pieces = packing.cut_stream(stream, 512).cache()
    found = {}
    for piece in sorted(pieces.collect(), key=lambda p: (p["id"], p["start"])):
        ids = found.setdefault(piece["id"], [])
        assert piece["start"] == len(ids) and len(piece["ids"]) == 4 * piece["length"] and piece["length"] > 0
        ids += np.frombuffer(piece["ids"], "<u4").tolist()
        assert piece["doc_tokens"] == len(_expected(TEXTS[piece["id"] % len(TEXTS)]))
    assert found == {i: _expected(text) for i, text, _ in rows}
    sequences = packing.packed_sequences(pieces, 512, pad_id=7).orderBy("sequence_id").collect()
    total = sum(map(len, found.values()))
    assert [s["n_tokens"] for s in sequences] == [512] * (total // 512) + [total % 512]
    assert all(len(s["tokens"]) == 2048 for s in sequences[:-1])
    last = np.frombuffer(sequences[-1]["tokens"], "<u4")
    assert len(last) in (512, total % 512) and set(last[total % 512 :]) <= {7}
    offsets = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("at"))
    for row in offsets.collect():
        at = 0
        for piece in row["at"]:
            assert piece["offset"] == at
            at += piece["length"]


def test_no_documents_give_no_pieces(spark):
    assert packing.cut_stream(packing.token_stream(spark.createDataFrame([], "doc_id long, text string"))).isEmpty()


def test_last_sequence_of_a_power_of_two_is_not_padded(spark):
    pieces = spark.createDataFrame([(0, 0, 1, b"abcd"), (0, 1, 1, b"efgh"), (1, 0, 3, b"i" * 12)], "sequence_id long, offset long, length long, ids binary")
    found = {r["sequence_id"]: bytes(r["tokens"]) for r in packing.packed_sequences(pieces, 8, pad_id=1).collect()}
    assert found == {0: b"abcdefgh", 1: b"i" * 12 + b"\x01\0\0\0" * 5}


def test_words_are_encoded_as_within_whole_texts():
    # Made-up text from characters that normalisers and split patterns treat in a special way.
    letters = " \t\r\v\f\x1c\x85\xa0　̧́'sSrReEdDab.,-!12ßéİΣσ각\U0001f600日٠<|endoftext|>﻿​‍\x00�"
    pick = random.Random(0)
    texts = ["".join(pick.choices(letters, k=pick.randrange(30))) for _ in range(2000)]
    with open(packing.default_tokenizer_path(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    found = encoder.encode([text.encode() for text in texts])
    tokenizer = encoder.tokenizer
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_accented_words_are_put_together_from_known_parts():
    with open(packing.default_tokenizer_path(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    encoder.encode(["été naïve дом , '".encode()])
    known = set(encoder.parts)
    assert {"été", "naïve", "дом"} <= known
    text = "Été,NAÏVE 'Дом,été"
    (found,) = encoder.encode([text.encode()])
    assert set(encoder.parts) == known
    assert np.frombuffer(found, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_plain_character_is_encoded_as_within_whole_texts():
    plain = [chr(c) for c in range(0x600) if packing.PLAIN_WORD.fullmatch(chr(c))]
    texts = [text for c in plain for text in (c, f"A{c}b", f"1{c}{c}", f"'{c}!", f"ж{c}İ")]
    with open(packing.default_tokenizer_path(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    found = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
