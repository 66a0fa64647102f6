"""A log-bilinear language model over the words of a corpus.

Words are counted over all training documents.  The most frequent ones, the end
of a text and one class for each ending of the other words are the symbols of a
neural model: a symbol follows another with a score that is the product of two
learnt vectors plus a bias.  It is trained in numpy by noise-contrastive
estimation on the counts of all neighbouring symbols, with the expectation over
the noise taken exactly rather than by sampling.  One matrix product then gives
every symbol's normalised log-probability after every other.  A word of a class
has the class's probability times its own share in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import by_row, split_words, text_slices
from taxilens.session import ensure_checkpoint_dir

SYMBOLS = 1024
CLASSES = 255
NAMED = SYMBOLS - CLASSES - 2
END, START = SYMBOLS - 2, SYMBOLS - 1
# Words whose counts every task keeps at hand; counts of the others are joined.
COMMON_WORDS = 1 << 18
DIMENSIONS = 32
NOISE = 10
STEPS = 150
RATE = 0.05


class Vocabulary(NamedTuple):
    """Totals, the common words by hash with their counts and symbols, and the weight of each class."""

    tokens: int
    distinct: int
    ends: int
    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_weight: np.ndarray

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not common) and symbol of each word."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64), NAMED + endings % CLASSES
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        hit = self.hashes[at] == words
        return np.where(hit, self.counts[at], 0), np.where(hit, self.symbols[at], NAMED + endings % CLASSES)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash), its ``class`` and ``n`` over all rows of ``text``; counted per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part.column("text"))
                found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                columns = [found.view(np.int64), words.endings[first] % CLASSES, n]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["word", "class", "n"])

    counted = texts.mapInArrow(count, "word long, class long, n long")
    return counted.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """Totals over ``counts`` and its ``COMMON_WORDS`` most frequent words."""
    classes = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    word, kind, n = (common.column(c).to_numpy() for c in ("word", "class", "n"))
    place = np.arange(len(word))
    symbols = np.where(place < NAMED, place, NAMED + kind)
    # A class weighs its words' counts, one more for each, and one for all unseen words.
    weight = np.ones(CLASSES)
    for row in classes:
        weight[row["class"]] += row.n + row.words
    np.subtract.at(weight, kind[:NAMED], n[:NAMED] + 1)
    order = np.argsort(word.view(np.uint64))
    return Vocabulary(
        sum(r.n for r in classes) + ends,
        sum(r.words for r in classes) + bool(ends),
        ends,
        word.view(np.uint64)[order],
        n[order],
        symbols[order],
        weight,
    )


def _with_context(symbols: np.ndarray, rows: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with their ends, the symbol before each, and the text of each."""
    bounds = by_row(rows, n_texts)
    after = np.insert(symbols, bounds[1:], END)
    of = np.insert(rows, bounds[1:], np.arange(n_texts))
    before = np.concatenate(([START], after[:-1]))
    before[bounds[:-1] + np.arange(n_texts)] = START
    return after, before, of


def neighbour_counts(texts: DataFrame, vocabulary) -> np.ndarray:
    """How often each symbol follows each other over all texts: at most ``SYMBOLS`` squared numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part.column("text"))
                _, symbols = vocabulary.value.look_up(words.hashes, words.endings)
                after, before, _ = _with_context(symbols, words.rows, part.num_rows)
                n = np.bincount(before * SYMBOLS + after, minlength=SYMBOLS * SYMBOLS)
                pair = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n[pair])], ["pair", "n"])

    total = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS * SYMBOLS)
    counts[total.column("pair").to_numpy()] = total.column("n").to_numpy()
    return counts.reshape(SYMBOLS, SYMBOLS)


def train_log_bilinear(counts: np.ndarray, dimensions: int = DIMENSIONS, steps: int = STEPS) -> np.ndarray:
    """Log-probability of each symbol (column) after each other (row), by noise-contrastive estimation.

    The model tells observed pairs from ``NOISE`` times as many whose second
    symbol is drawn by frequency.  Scores are normalised at the end, so each
    row is a distribution whatever the training reached.
    """
    size = len(counts)
    random = np.random.default_rng(0)
    often = (counts.sum(axis=0) + 1e-3).astype(np.float32)
    noise = often / often.sum()
    total = max(1.0, counts.sum())
    seen = (counts / total).astype(np.float32)
    noisy = (NOISE * counts.sum(axis=1, keepdims=True) / total).astype(np.float32) * noise
    margin = np.log(NOISE * noise)
    context, target = (random.normal(0, 0.1, (size, dimensions)).astype(np.float32) for _ in range(2))
    weights = [context, target, np.log(noise)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        real = 1 / (1 + np.exp(margin - weights[0] @ weights[1].T - weights[2]))
        slope = seen - (seen + noisy) * real
        gradients = [slope @ weights[1], slope.T @ weights[0], slope.sum(axis=0)]
        for w, g, (mean, square) in zip(weights, gradients, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    scores = (weights[0] @ weights[1].T + weights[2]).astype(np.float64)
    # Only the first word's context starts a text: nothing is ever followed by it.
    scores[:, START] = -np.inf
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learnt from the ``training`` rows.

    Returns one row per row of ``docs``: ``id``, ``training``, ``n_tokens``
    (words, A-Z as a-z, and one end), ``n_known`` (tokens that training saw),
    ``train_tokens``, ``base_score`` (by word frequency alone, one added to
    each count) and ``score``.  Null texts count as empty: only their end is scored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text_col).alias("text"),
    )
    learnt = docs.where(training).select(F.col(text_col).alias("text"))
    counts = word_counts(learnt).checkpoint()
    words = build_vocabulary(counts, learnt.count())
    vocabulary = spark.sparkContext.broadcast(words)
    chances = spark.sparkContext.broadcast(
        (train_log_bilinear(neighbour_counts(learnt, vocabulary)) / np.log(10)).astype(np.float32)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, after_each = vocabulary.value, chances.value
        shares = np.log10(known.class_weight)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, size = split_words(part.column("text")), part.num_rows
                count, symbols = known.look_up(found.hashes, found.endings)
                after, before, of = _with_context(symbols, found.rows, size)

                def add(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
                    return np.bincount(rows, values, minlength=size)

                own = np.log10(count + 1.0)
                classed = symbols >= NAMED
                within = np.where(classed, own - shares[np.where(classed, symbols - NAMED, 0)], 0.0)
                model = add(after_each[before, after], of) + add(within, found.rows)
                rare = np.flatnonzero(count == 0)
                order = rare[np.lexsort((found.hashes[rare], found.rows[rare]))]
                word, row = found.hashes[order], found.rows[order]
                first = np.ones(len(order), bool)
                first[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
                starts = np.flatnonzero(first)
                times = np.diff(np.append(starts, len(order)))
                bounds = by_row(row[starts], size)
                structs = pa.StructArray.from_arrays(
                    [pa.array(word[starts].view(np.int64)), pa.array(times)], ["word", "times"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in ("row", "id", "training")),
                        pa.array(np.bincount(found.rows, minlength=size)),
                        pa.array(add((count > 0) * 1.0, found.rows).astype(np.int64)),
                        pa.array(add(own, found.rows)),
                        pa.array(model),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), structs),
                    ],
                    ["row", "id", "training", "words", "known", "own", "model", "rare"],
                )

    id_type = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(
        score,
        f"row long, id {id_type}, training boolean, words long, known long, own double, model double, "
        "rare array<struct<word:long,times:long>>",
    )
    # A text's sums travel with its first rare word; texts without any get a word of their own that none has.
    none = F.array(F.struct(F.xxhash64("row").alias("word"), F.lit(0).cast("long").alias("times")))
    spread = scored.select(
        "row", "id", "training", "words", "known", "own", "model",
        F.posexplode(F.when(F.size("rare") > 0, F.col("rare")).otherwise(none)).alias("at", "rare"),
    ).select(
        "row",
        *(F.when(F.col("at") == 0, F.col(c)).alias(c) for c in ("id", "training", "words", "known", "own", "model")),
        "rare.word",
        "rare.times",
    )
    least = int(words.counts.min()) if len(words.counts) else 0
    seen = F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
    extra = F.coalesce(F.col("times") * F.log10(F.col("n") + 1), F.lit(0.0))
    tokens, ends = F.col("words") + 1, F.lit(float(np.log10(words.ends + 1.0)))
    return (
        spread.join(counts.where(F.col("n") <= least).select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(
            *(F.max(c).alias(c) for c in ("id", "training", "words")),
            (F.max("known") + F.sum(seen)).alias("known"),
            F.sum("own").alias("own"),
            F.sum("model").alias("model"),
            F.sum(extra).alias("extra"),
        )
        .select(
            "id",
            "training",
            tokens.alias("n_tokens"),
            (F.col("known") + int(words.ends > 0)).alias("n_known"),
            F.lit(words.tokens).cast("long").alias("train_tokens"),
            (F.col("own") + F.col("extra") + ends - tokens * float(np.log10(words.tokens + words.distinct + 1.0))).alias(
                "base_score"
            ),
            (F.col("model") + F.col("extra")).alias("score"),
        )
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every document, learnt from six sevenths of them.

    Documents whose CRC-32 of ``doc_id``, as text, leaves 2 when divided by 7
    are held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).select(
        F.col("id").alias("doc_id"),
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
