"""Byte-level BPE with a sentencepiece model built from a rank file.

A ranks file lists byte strings in the order in which merges made them.  Each
becomes a piece of a sentencepiece BPE model: bytes stand as printable
characters, one each, and the score is the negative rank, so the model joins
the same neighbours first.  The model does no normalisation of its own.  Texts
are cut by the split pattern, each match is encoded by itself, and ids decode
by the inverse mapping.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import text_slices

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_MATCHES = 150_000
CACHED_LENGTH = 64
# Results are handed on after so much text: ids and decoded bytes take several times its memory.
RESULT_TEXT_BYTES = 1 << 20
# One printable character for each byte value, clear of white space and controls.
BYTE_CHARACTERS = "".join(chr(0x4E00 + b) for b in range(256))


def default_ranks_path() -> str:
    """The multilingual rank file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[rank] for rank in range(len(tokens))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def _field(number: int, value: bytes | int) -> bytes:
    """A protobuf field: length-delimited for bytes, a varint for whole numbers."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def as_characters(data: bytes) -> str:
    """``data`` with one printable character for each byte."""
    return data.decode("latin-1").translate(_TO_CHARACTERS)


_TO_CHARACTERS = dict(enumerate(BYTE_CHARACTERS))


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks.

    The unknown piece that the format demands comes last; every byte is a
    token, so it is never used.
    """
    normal, unknown, bpe = 1, 2, 2

    def piece(text: str, score: float, kind: int) -> bytes:
        score_field = _varint(2 << 3 | 5) + struct.pack("<f", score)
        return _field(1, _field(1, text.encode()) + score_field + _field(3, kind))

    pieces = [piece(as_characters(token), -float(rank), normal) for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    no_ids = 2**64 - 1
    trainer += b"".join(_field(number, no_ids) for number in (41, 42, 43))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe(dict):
    """Encoder and decoder for one worker: a dict of matches of the split pattern to their ids.

    Ids are bytes: little-endian unsigned 32-bit integers, one after the other.
    Ids of short matches are remembered, up to a bounded number.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = {token: struct.pack("<I", rank) for rank, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.find = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        # A match that is a token has that id alone, whichever merges would reach it.
        ids = self.whole.get(data)
        if ids is None:
            found = self.model.encode_as_ids(as_characters(data))
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(match) <= CACHED_LENGTH:
            if len(self) >= CACHED_MATCHES:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.find(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None
) -> DataFrame:
    """Token ids of every whole text, and the bytes they decode to.

    Returns one row per row of ``docs``: ``id``, ``n_tokens``, ``tokens`` (ids
    as little-endian unsigned 32-bit integers) and ``decoded`` (UTF-8 bytes).
    Null texts count as empty and have no tokens.  Strings that look like
    special tokens are ordinary text.
    """
    return _encoded(docs, id_col, text_col, ranks_path, {"tokens": _unchanged, "decoded": _unchanged}, "binary")


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """As :func:`encode_documents`, with SHA-256 digests in place of ids and bytes."""
    return _encoded(docs, id_col, text_col, ranks_path, {"ids_sha256": _digest, "decoded_sha256": _digest}, "string")


def _unchanged(data: bytes) -> bytes:
    return data


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _encoded(
    docs: DataFrame, id_col: str, text_col: str, ranks_path: str | None, results: dict[str, Callable], kind: str
) -> DataFrame:
    """``results`` names the column made from the ids and the one made from what they decode to."""
    # Executors need no file: the vocabulary, of fixed size, goes with the broadcast.
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokens.value)
        for batch in batches:
            for part in text_slices(batch, "text", RESULT_TEXT_BYTES):
                counts, columns = [], [[] for _ in results]
                for text in part.column("text").to_pylist():
                    ids = bpe.encode(text or "")
                    counts.append(len(ids) // 4)
                    for column, made_by, value in zip(columns, results.values(), (lambda: ids, lambda: bpe.decode(ids))):
                        column.append(made_by(value()))
                arrays = [pa.array(column, pa.binary() if kind == "binary" else pa.string()) for column in columns]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), *arrays], ["id", "n_tokens", *results])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, n_tokens long, " + ", ".join(f"{name} {kind}" for name in results))
