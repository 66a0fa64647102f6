"""Pack token ids of documents into sequences of one length: concatenate and cut.

All documents form one stream of ids.  The first pass tokenizes them and notes
where each document begins within its partition.  Prefix sums over the totals
of the partitions, one number each, turn that into a place in the whole stream.
The second pass cuts every document where a window of the stream ends, so only
the last sequence has room left, and no sort or shuffle of texts is needed.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from taxilens.llm.terms import SPACED_WORDS, term_lists
from taxilens.llm.words import text_slices
from taxilens.session import shared_root

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 2
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 500_000
# Latin and Cyrillic without white space, format characters and combining marks:
# normalising such a word only lowers each character.
PLAIN_WORD = re.compile("[!-~\u00a1-\u00ac\u00ae-\u02ff\u0400-\u0482\u048a-\u052f]+")
# Stands between the ids of two words; no id has a fourth byte of 255.
WORD_END = b"\xff" * 4


def default_tokenizer_path() -> str:
    """The word tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Ids of texts by a tokenizer that lowers case and never joins what white space or its split pattern parts.

    Such a tokenizer gives a word the same ids in every text, so each new word
    is encoded once, and one of Latin or Cyrillic is put together from parts seen
    in other words.  Ids are bytes: little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Strings of special tokens within a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # The model knows each byte as a printable character.
        self.spell = normalizers.ByteLevel().normalize_str
        split = json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]
        self.find_parts = regex.compile(split["pattern"]["Regex"] + "|\n").findall
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        found: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[bytes]]] = []
        held = 0
        for row, text in enumerate(texts):
            for words in term_lists(text, SPACED_WORDS):
                waiting.append((row, words))
                held += len(words)
                if held >= WORDS_AT_ONCE:
                    self._encode_words(waiting, found)
                    waiting, held = [], 0
        self._encode_words(waiting, found)
        return [b"".join(ids) for ids in found]

    def _encode_words(self, lists: list[tuple[int, list[bytes]]], found: list[list[bytes]]) -> None:
        for remembered in (self.words, self.parts):
            if len(remembered) > REMEMBERED_WORDS:
                remembered.clear()
        new = b"\n".join(set().union(*(words for _, words in lists)).difference(self.words)).decode().split("\n")
        plain = list(filter(PLAIN_WORD.fullmatch, new))
        parts = self.find_parts("\n".join(plain).lower())
        self.parts["\n"] = WORD_END
        self._encode_parts(list(set(parts).difference(self.parts)))
        ids = b"".join(map(self.parts.__getitem__, parts)).split(WORD_END)
        self.words.update(zip(map(str.encode, plain), ids))
        other = list(set(new).difference(plain)) if len(plain) < len(new) else []
        for word, encoded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.words[word.encode()] = _packed(encoded.ids)
        for row, words in lists:
            found[row].append(b"".join(map(self.words.__getitem__, words)))

    def _encode_parts(self, parts: list[str]) -> None:
        spelled = self.spell("\n".join(parts)).split(self.spell("\n"))
        for part, letters in zip(parts, spelled):
            self.parts[part] = _packed([token.id for token in self.model.tokenize(letters)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python worker, which remembers words from one task to the next."""
    return WordEncoder(tokenizer)


def token_stream(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None, end_id: int = END_ID
) -> DataFrame:
    """Ids of every whole text with ``end_id`` after them, and their place in one stream of all documents.

    Returns one row per row of ``docs``: ``id``, ``n_tokens``, ``tokens``
    (little-endian unsigned 32-bit integers) and ``stream_start``, the number of
    ids before it.  A null text counts as empty and has ``end_id`` alone.  The
    ids are written to the shared folder, which fixes the order of the stream
    even if executors are lost; another run may order documents differently.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each worker fills one core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, before = _worker_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                tokens = [ids + end for ids in encoder.encode(rows.column("text").cast(pa.binary()).to_pylist())]
                counts, starts = [len(ids) // 4 for ids in tokens], []
                for count in counts:
                    starts.append(before)
                    before += count
                columns = [[part] * len(tokens), starts, counts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(tokens, pa.binary())],
                    ["id", "part", "before", "n_tokens", "tokens"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    folder = f"{shared_root(spark)}/taxilens/token_stream/{uuid4().hex}"
    encoded = rows.mapInArrow(tokenize, f"id {id_type}, part long, before long, n_tokens long, tokens binary")
    encoded.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the first pass.
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    return stored.join(F.broadcast(starts), "part").select(
        "id", "n_tokens", (F.col("part_start") + F.col("before")).alias("stream_start"), "tokens"
    )


def cut_stream(stream: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut the documents of a :func:`token_stream` at every ``length`` ids of the stream.

    Returns one row per piece: ``id``, ``start`` (ids of its document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (ids before it
    in its sequence) and ``ids``.
    """
    windows = F.expr(f"sequence(stream_start div {length}, (stream_start + n_tokens - 1) div {length})")

    def piece(window):
        begin = F.greatest(window * length, "stream_start")
        end = F.least((window + 1) * length, F.col("stream_start") + F.col("n_tokens"))
        start = begin - F.col("stream_start")
        return F.struct(
            start.alias("start"),
            (end - begin).alias("length"),
            window.alias("sequence_id"),
            (begin - window * length).alias("offset"),
            F.substring("tokens", (start * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
        )

    pieces = stream.select("id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(windows, piece)).alias("piece"))
    return pieces.select("id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids")


def packed_sequences(pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0) -> DataFrame:
    """Join the pieces of :func:`cut_stream` to sequences: ``sequence_id``, ``n_tokens``, ``tokens``.

    A sequence with room left is filled with ``pad_id`` to ``length``, unless
    its own length is a power of two, which hardware takes as it is.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    tokens = F.aggregate(ordered, F.lit(b""), lambda joined, piece: F.concat(joined, piece["ids"]))
    whole = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), tokens.alias("tokens"))
    missing = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(F.lit(length) - F.col("n_tokens")).cast("int")
    padding = F.unhex(F.repeat(F.lit(struct.pack("<I", pad_id).hex()), missing))
    return whole.withColumn("tokens", F.concat("tokens", padding))
