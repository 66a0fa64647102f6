"""Language of a text: known words first, then ever shorter character n-grams.

Training counts words per language on a bounded sample of labelled texts.  A
word seen repeatedly adds its log frequency in each language.  Any other word,
such as a whole line of a script without spaces, is scored by its character
n-grams: by those of the longest length of which training saw any, down to
single characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import text_slices
from taxilens.session import ensure_checkpoint_dir

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1000
LONGEST_GRAM = 4
CACHED_WORDS = 300_000
NOT_LETTERS = r"[^\p{L}\p{M}]+"


class Frequencies(NamedTuple):
    """The row of each entry in ``logs``: its log frequency in every language.  Row 0 is zero and has no entry."""

    rows: dict[str, int]
    logs: np.ndarray


class LanguageModel(NamedTuple):
    """Languages in order, and the frequencies of words and n-grams in each."""

    languages: list[str]
    words: Frequencies
    grams: Frequencies


def train_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from about ``rows_per_language`` different texts of every language, or all if it has fewer.

    The texts are chosen by their hash, so reruns agree.  Rows without a
    language or text teach nothing.  Words seen once are left to the n-grams,
    which are taken from all words.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = (
        labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .where("text is not null and lang is not null")
        .withColumn("key", F.xxhash64("text"))
    )
    rate = rows.groupBy("lang").agg((F.lit(float(rows_per_language)) / F.count_distinct("key")).alias("rate"))
    place = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    sample = rows.join(F.broadcast(rate), "lang").where(place < F.col("rate")).dropDuplicates(["lang", "key"])
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\s]+", "")
    words = (
        sample.select("lang", F.explode(F.split(plain, r"\s+")).alias("entry"))
        .where("entry != ''")
        .groupBy("entry", "lang")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    grams = words.mapInArrow(_count_grams, words.schema).groupBy("entry", "lang").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(grams["lang"].unique())
    return LanguageModel(languages, _frequencies(words.where("n > 1").toPandas(), languages), _frequencies(grams, languages))


def _all_grams(marked: str) -> Iterator[str]:
    for length in range(1, LONGEST_GRAM + 1):
        for start in range(len(marked) - length + 1):
            yield marked[start : start + length]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of counted words, with their count per language."""
    for batch in batches:
        found: defaultdict[tuple[str, str], int] = defaultdict(int)
        for word, lang, n in zip(*(column.to_pylist() for column in batch.columns)):
            for gram in _all_grams(f" {word} "):
                found[gram, lang] += n
        entries, languages = zip(*found) if found else ((), ())
        columns = [pa.array(entries, pa.string()), pa.array(languages, pa.string()), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "lang", "n"])


def _frequencies(counts: pd.DataFrame, languages: list[str]) -> Frequencies:
    """From rows ``(entry, lang, n)``.  What a language lacks is equally rare in all, however little each has."""
    places, entries = pd.factorize(counts["entry"])
    rows = {entry: row for row, entry in enumerate(entries, 1)}
    table = np.zeros((len(rows), len(languages)))
    table[places, np.searchsorted(languages, counts["lang"])] = counts["n"]
    logs = np.zeros((len(rows) + 1, len(languages)), np.float32)
    if rows:
        total = table.sum(axis=0) + 0.5 * len(rows)
        logs[1:] = np.log(np.where(table > 0, (table + 0.5) / total, 0.5 / total.max()))
    return Frequencies(rows, logs)


class _Scorer(dict):
    """Maps a word, as bytes, to a row of ``scores``; row 0 is for words without letters."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.letters = regex.compile(NOT_LETTERS)
        self.scores = np.zeros((CACHED_WORDS + 1, len(model.languages)), np.float32)

    def __missing__(self, word: bytes) -> int:
        plain = word.decode("utf-8", "replace").lower()
        if not plain.isalpha():
            plain = self.letters.sub("", plain)
        row = len(self) + 1 if plain else 0
        if plain:
            known = self.model.words.rows.get(plain)
            self.scores[row] = self._by_grams(f" {plain} ") if known is None else self.model.words.logs[known]
        self[word] = row
        return row

    def _by_grams(self, marked: str) -> np.ndarray:
        """Mean score of the word's n-grams, of the longest length of which any is known."""
        rows, logs = self.model.grams
        for n in range(LONGEST_GRAM, 0, -1):
            found = list(filter(None, map(rows.get, [marked[i : i + n] for i in range(len(marked) - n + 1)])))
            if found:
                return np.add.reduce(logs[found]) / len(found)
        return self.scores[0]

    def predict(self, text: str) -> tuple[str, float]:
        total, any_letter = np.zeros(len(self.model.languages)), False
        words = text.encode().split()
        for at in range(0, len(words), CACHED_WORDS // 2):
            part = words[at : at + CACHED_WORDS // 2]
            if len(self) + len(part) > CACHED_WORDS:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
            any_letter |= bool(rows.any())
        if not any_letter or not self.model.languages:
            return UNDETERMINED, 0.0
        chances = np.exp(total - total.max())
        best = int(total.argmax())
        return self.model.languages[best], float(chances[best] / chances.sum())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``language``: the likeliest language of the text and its probability.

    The text alone decides.  Null texts and texts without letters get ``und``
    and 0, as do all texts if the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = []
            for part in text_slices(pa.RecordBatch.from_arrays([batch], ["text"]), "text"):
                found += [scorer.predict(text or "") for text in part.column("text").to_pylist()]
            lang, score = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"]
            )

    identified = F.arrow_udf(identify, "struct<lang:string,score:double>")
    return docs.withColumn("language", identified(F.col(text_col)))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  Documents whose CRC-32 of
    the id, as text, leaves 2 when divided by 4 are held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without those whose text shows no language, or none more likely than not.

    If no row has both a language and words, only texts without letters are left out.
    """
    model = train_language_model(docs, text_col, lang_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"[\p{L}\p{M}]"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    found = identify_languages(rows, model)
    return found.where((F.col("language.lang") != UNDETERMINED) & (F.col("language.score") >= 0.5)).select("doc.*")
