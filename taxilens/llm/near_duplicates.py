"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Steps: one pass over the texts takes each document's set of word shingles, its
minima under many hash functions, the low bits of those minima packed into a
few integers, and one key per band of minima.  Documents with equal sets become
one class at once, so copies cost nothing further.  Classes that share a band
key are candidates; the packed bits estimate their similarity by counting equal
bits, corrected for chance agreement, and only pairs that may reach the
threshold are confirmed on their full sets.

Within a bucket, classes are first compared with one class only (the smallest
id).  Pairs of classes that this leaves in different components are then all
compared, by longer signatures taken for these classes only, so large families
of near copies never become all their pairs and no link between components is
lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.ranks import one_row_per_id
from taxilens.llm.words import Words, by_row, mix, odd_constants, split_words, text_slices
from taxilens.operators.graph import component_ids
from taxilens.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class NearDuplicateRule:
    """What counts as a near duplicate, and how candidates are found.

    Two sets link when 100 * intersection >= ``percent`` * union.  ``bands`` of
    ``rows`` minima miss a pair at the threshold with probability
    ``(1 - (percent / 100) ** rows) ** bands``: 5e-6 for the defaults.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    contested_hashes: int = 2048
    estimate_miss: float = 1e-7

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


BITS = 2
TILE = 512


def shingles(words: Words, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows and the text of each, in order.

    A text with fewer words has its whole sequence as its one shingle.
    """
    hashes, rows = words.hashes, words.rows
    bounds = by_row(rows, n_texts)
    count = np.diff(bounds)
    weights = odd_constants(size, 5)
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        total += hashes[k : len(hashes) - size + 1 + k] * weights[k]
    whole = rows[: len(total)] == rows[size - 1 :] if len(total) else np.zeros(0, bool)
    out, of = mix(total[whole]), rows[: len(total)][whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        sums = np.array(
            [(hashes[bounds[i] : bounds[i + 1]] * weights[: count[i]]).sum() + np.uint64(count[i]) for i in short],
            np.uint64,
        )
        out, of = np.concatenate((out, mix(sums))), np.concatenate((of, short))
        order = np.argsort(of, kind="stable")
        out, of = out[order], of[order]
    return out, of


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    found, of = shingles(split_words(texts), len(texts), size)
    bounds = by_row(of, len(texts))
    return [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:])]


def _minima(values: np.ndarray, salts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(salts), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(values), 512):
        block = values[None, a : a + 512] ^ salts[:, None]
        block *= factors[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def _packed(least: np.ndarray) -> np.ndarray:
    """Low bits of all minima, mixed first, as whole numbers: one run per bit.

    The low bits of a minimum itself depend on those of its shingle alone, so
    two shingles would agree by chance under all hash functions or under none.
    """
    least = mix(least)
    planes = [np.packbits((least >> np.uint64(b) & np.uint64(1)).astype(bool)) for b in range(BITS)]
    return np.concatenate(planes).view(np.int64)


def _sketcher(rule: NearDuplicateRule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts, factors = odd_constants(rule.contested_hashes, 14), odd_constants(rule.contested_hashes, 15)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [_packed(_minima(v, salts, factors)) for v in shingle_sets(part.column("text"), rule.words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(found, pa.list_(pa.int64()))], ["head", "sketch"]
                )

    return sketch


def _profiler(rule: NearDuplicateRule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts, factors = odd_constants(rule.hashes, 11), odd_constants(rule.hashes, 12)
        lanes = odd_constants(rule.rows, 13)
        band = np.arange(rule.bands, dtype=np.uint64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, digests, sketches, keys = [], [], [], []
                for values in shingle_sets(part.column("text"), rule.words):
                    sizes.append(len(values))
                    if not len(values):
                        digests.append(None), sketches.append(None), keys.append(None)
                        continue
                    digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                    least = _minima(values, salts, factors)
                    sketches.append(_packed(least))
                    grouped = (least.reshape(rule.bands, rule.rows) * lanes).sum(axis=1, dtype=np.uint64)
                    keys.append(mix(grouped + band).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(sketches, pa.list_(pa.int64())),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "digest", "sketch", "bands"],
                )

    return profile


def least_matches(rule: NearDuplicateRule, hashes: int) -> int:
    """Fewest equal minima a pair at the threshold shows but with probability ``estimate_miss``."""
    agree = rule.percent / 100 + (1 - rule.percent / 100) / 2**BITS
    below = 0.0
    for k in range(hashes + 1):
        below += exp(
            lgamma(hashes + 1) - lgamma(k + 1) - lgamma(hashes - k + 1) + k * log(agree) + (hashes - k) * log1p(-agree)
        )
        if below > rule.estimate_miss:
            return k
    return hashes


def equal_minima(a: Column, b: Column, hashes: int) -> Column:
    """How many packed minima of two sketches agree in all their bits."""
    words = hashes // 64
    differ = F.lit(0)
    for w in range(words):
        bits = F.lit(0).cast("long")
        for plane in range(BITS):
            bits = bits.bitwiseOR(a[plane * words + w].bitwiseXOR(b[plane * words + w]))
        differ = differ + F.bit_count(bits)
    return F.lit(hashes) - differ


def estimated_similarity(a: Column, b: Column, hashes: int) -> Column:
    """Jaccard similarity from equal low bits, corrected for agreement by chance."""
    chance = 1 / 2**BITS
    return (equal_minima(a, b, hashes) / hashes - chance) / (1 - chance)


def may_link(a: Column, b: Column, rule: NearDuplicateRule, hashes: int) -> Column:
    """Whether the estimate leaves it possible that two sets reach the threshold."""
    chance = 1 / 2**BITS
    least = (least_matches(rule, hashes) / hashes - chance) / (1 - chance)
    return estimated_similarity(a, b, hashes) >= least - 1e-9


def _tiled(members: DataFrame) -> DataFrame:
    """Rows of each bucket dealt into blocks, and sent to every pair of blocks they belong to.

    A tile holds two blocks of about ``TILE`` rows at most, so a large bucket
    is compared in many tasks and none holds it whole.
    """
    return (
        members.withColumn("block", F.pmod(F.xxhash64("head"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("bucket", "head", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that end with a tile's last row, each with the bounds of its tiles."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        keys = np.stack([rows.column(c).to_numpy() for c in ("bucket", "low", "high")])
        starts = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1))
        yield rows.slice(0, starts[-1]), starts
        held = rows.slice(starts[-1])
    if held is not None:
        yield held, np.array([0, held.num_rows])


def _comparer(rule: NearDuplicateRule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of different components within a tile that may reach the threshold."""
    hashes, words = rule.contested_hashes, rule.contested_hashes // 64
    least = least_matches(rule, hashes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _whole_tiles(batches):
            if not rows.num_rows:
                continue
            bucket, head, component, block, low, high = (
                rows.column(c).to_numpy() for c in ("bucket", "head", "component", "block", "low", "high")
            )
            sketch, bands = (rows.column(c).flatten().to_numpy().reshape(len(head), -1) for c in ("sketch", "bands"))
            left, right = [], []
            for start, end in zip(bounds, bounds[1:]):
                for i in range(start, end - 1):
                    rest = slice(i + 1, end)
                    apart = component[rest] != component[i]
                    if low[i] != high[i]:
                        apart &= block[rest] != block[i]
                    others = np.flatnonzero(apart) + i + 1
                    differ = sketch[others] ^ sketch[i]
                    unequal = np.bitwise_count((differ[:, :words] | differ[:, words:]).view(np.uint64)).sum(axis=1, dtype=int)
                    others = others[hashes - unequal >= least]
                    # A pair comes from the first of its common buckets only.
                    shared = (bands[others] == bands[i]).argmax(axis=1)
                    others = others[bands[i][shared] == bucket[i]]
                    left.append(np.maximum(head[others], head[i]))
                    right.append(np.minimum(head[others], head[i]))
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], ["a", "b"])

    return compare


def _confirmer(rule: NearDuplicateRule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[int | None, np.ndarray | None] = (None, None)
        for batch in batches:
            for part in text_slices(batch, "text_a"):
                left, right, linked = part.column("a").to_pylist(), part.column("b").to_pylist(), []
                for i, values in enumerate(shingle_sets(part.column("text_a"), rule.words)):
                    if known[0] != right[i]:
                        known = right[i], shingle_sets(part.column("text_b").slice(i, 1), rule.words)[0]
                    common = len(np.intersect1d(values, known[1], assume_unique=True))
                    linked.append(100 * common >= rule.percent * (len(values) + len(known[1]) - common))
                keep = pa.array(linked, pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(left, pa.int64()).filter(keep), pa.array(right, pa.int64()).filter(keep)], ["a", "b"]
                )

    return confirm


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Group of near duplicates of every document.

    Returns one row per row of ``docs``: ``id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id reachable by links, its own included)
    and ``kept`` (whether that is its own id).  Null, empty or blank texts have
    an empty set and link with nothing.  Rows without an id are kept and link
    with nothing; rows that repeat an id share its group.  Ids are integers.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = texts.mapInArrow(
        _profiler(rule), "id long, n_shingles long, digest binary, sketch array<long>, bands array<long>"
    ).checkpoint()

    classes = (
        profiles.where("digest is not null and id is not null")
        .groupBy("digest")
        .agg(
            F.min("id").alias("head"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
            F.first("bands").alias("bands"),
        )
    )
    # A bucket is a band key that at least two classes share.
    spread = classes.select("head", F.explode("bands").alias("bucket"))
    hubs = spread.groupBy("bucket").agg(F.min("head").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = spread.join(hubs.drop("n"), "bucket").checkpoint()

    sketches = (
        classes.select("head", "sketch")
        .join(members.select("head").distinct(), "head")
        .checkpoint()
    )

    def possible(pairs: DataFrame) -> DataFrame:
        a, b = (sketches.select(F.col("head").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
        return (
            pairs.join(a, "a")
            .join(b, "b")
            .where(may_link(F.col("sketch_a"), F.col("sketch_b"), rule, rule.hashes))
            .select("a", "b")
        )

    first = possible(members.where("head != hub").select(F.col("head").alias("a"), F.col("hub").alias("b")).distinct())
    links = _confirmed(first.checkpoint(), texts, rule).checkpoint()
    labels = component_ids(links, "a", "b")

    # Buckets that still hold several components: compare across these.
    placed = members.join(labels.withColumnRenamed("node", "head"), "head", "left").select(
        "bucket", "head", F.coalesce("component", "head").alias("component")
    )
    open_buckets = (
        placed.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("component").alias("first"), F.max("component").alias("last"))
        .where("first != last")
        .select("bucket", F.ceil(F.col("n") / TILE).alias("blocks"))
    )
    contested = placed.join(open_buckets, "bucket").checkpoint()
    longer = (
        texts.join(contested.select(F.col("head").alias("id")).distinct(), "id")
        .dropDuplicates(["id"])
        .mapInArrow(_sketcher(rule), "head long, sketch array<long>")
        .join(classes.select("head", "bands"), "head")
    )
    across = (
        _tiled(contested)
        .join(longer, "head")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_comparer(rule), "a long, b long")
        .join(first, ["a", "b"], "left_anti")
    )
    found = _confirmed(across.checkpoint(), texts, rule)
    labels = component_ids(links.unionByName(found).checkpoint(), "a", "b")

    # Only classes of several documents, or linked ones, need another id than their own.
    groups = (
        classes.select("digest", "head", "copies")
        .join(labels.withColumnRenamed("node", "head"), "head", "left")
        .where("copies > 1 or component is not null")
        .select("digest", F.coalesce("component", "head").alias("component"))
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return profiles.select("id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Those pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = texts.join(ends, "id").dropDuplicates(["id"]).checkpoint()
    a, b = (needed.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirmer(rule), "a long, b long"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """``docs`` with one row of each group left: one with the smallest id.  Rows without an id all stay."""
    removed = (
        near_duplicate_groups(docs, id_col, text_col, rule)
        .where("not kept")
        .select(F.col("id").alias(id_col))
        .distinct()
    )
    return one_row_per_id(docs.join(removed, id_col, "left_anti").select(docs.columns), id_col)
