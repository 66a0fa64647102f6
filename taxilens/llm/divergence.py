"""How far the word use of each source lies from the rest of its language.

Terms with equal counts behave alike, so they are grouped into cells: by their
counts in a source and in its language to rank terms, by their counts in all
sources to compare sources.  A measure is worked out once per cell, the few
cells that reach the best ranks follow from running sums of how many terms the
cells hold, and only those are turned back into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.terms import LETTER_TERMS, term_lists
from taxilens.llm.words import text_slices
from taxilens.session import ensure_checkpoint_dir

LEAST_DOCUMENTS = 30
LISTED_TERMS = 50
SCALE = 1_000_000_000
PRIOR = 5
HELD_COUNTS = 400_000
MATRIX_CELLS = 1 << 21


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, summed over runs of rows; a null term per group."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            terms = [None, *counts]
            columns = [
                pa.array([lang] * len(terms), pa.string()),
                pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()),
                pa.array([0, *counts.values()], pa.int64()),
                pa.array([0, *map(documents[lang, source].__getitem__, counts)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for rows in text_slices(batch, "text"):
            keys = zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist())
            for key, text in zip(keys, rows.column("text").cast(pa.binary()).to_pylist()):
                counts, seen = occurrences[key], set()
                for terms in term_lists(text, LETTER_TERMS):
                    counts.update(terms)
                    seen.update(terms)
                documents[key].update(seen)
            if sum(map(len, occurrences.values())) > HELD_COUNTS:
                yield from flush()
    yield from flush()


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Occurrences ``n`` of every term per ``lang`` and ``source``, and how many ``documents`` of the language hold it.

    Null texts, languages and sources count as empty strings.  Every group that
    occurs also has one row with a null term and no occurrences.
    """
    rows = docs.select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source")))
    )
    partial = rows.mapInArrow(_partial_counts, "lang string, source string, term binary, n long, documents long")
    # One shuffle serves the sums per source and the sums per language.
    summed = (
        partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    return summed.withColumn("documents", F.sum("documents").over(Window.partitionBy("lang", "term")))


def _share(count: str, total: str) -> Column:
    """A term's share of all occurrences in billionths, evened out by ``PRIOR`` and rounded down, plus 1; exact."""
    # Decimals, as the product outgrows 64 bits at ten billion occurrences.
    scaled = f"{SCALE} * cast({count} + {PRIOR} as decimal(28, 0))"
    return F.expr(f"1 + ({scaled}) div cast({total} + {PRIOR} * n_kept as decimal(28, 0))")


def _exact_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """As :func:`_share`, by long division three decimal digits at a time."""
    left, share = counts + PRIOR, np.zeros_like(counts)
    for _ in range(3):
        share = share * 1000 + left * 1000 // totals
        left = left * 1000 % totals
    return share + 1


def rank_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the sources of each language with one another, and find the terms that set each apart.

    A language keeps the terms that ``LEAST_DOCUMENTS`` of its documents hold.
    The difference of two shares of a term is taken in billionths.  Rows with
    ``part`` ``pair`` give, for each source, every other source of the language
    with the sum of all differences.  Rows with ``part`` ``term`` give the
    ``LISTED_TERMS`` terms whose share in the source exceeds that in the
    language most.  Returns ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank``; equal values rank by item, as UTF-8 bytes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = term_counts(docs, text_col, lang_col, source_col)
    kept = F.col("term").isNull() | (F.col("documents") >= LEAST_DOCUMENTS)
    per_source = F.sort_array(F.collect_list(F.struct("source", "n")))
    # One row per kept term, and one with a null term that lists the sources of the language.
    terms = (
        counts.where(kept)
        .groupBy("lang", "term")
        .agg(per_source.alias("counts"), F.sum("n").alias("lang_n"))
        .withColumn("term", F.col("term").cast("string"))
        .checkpoint()
    )
    languages = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("term").alias("n_kept"))
    groups = (
        terms.select("lang", F.inline("counts"))
        .groupBy("lang", "source")
        .agg(F.sum("n").alias("total"))
        .join(languages, "lang")
        .checkpoint()
    )
    return _source_distances(terms, groups).unionByName(_telling_terms(terms, groups))


def _telling_terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    group = ["lang", "source"]
    found = terms.where("term is not null").select("lang", "term", "lang_n", F.inline("counts"))
    cells = (
        found.groupBy(*group, "n", "lang_n")
        .agg(F.count("*").alias("terms"))
        .join(groups, group)
        .withColumn("value", _share("n", "total") - _share("lang_n", "lang_total"))
        .where("value > 0")
        .select(*group, "n", "lang_n", "value", "terms")
    )
    highest = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    # Each value has a term at least, so no more values can matter than ranks.
    values = values.withColumn("place", F.row_number().over(highest)).where(F.col("place") <= LISTED_TERMS)
    before = F.coalesce(F.sum("terms").over(highest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < LISTED_TERMS).select(*group, "value", "before")
    chosen = cells.join(values, [*group, "value"]).select(*group, "n", "lang_n", "value", "before")
    alike = Window.partitionBy(*group, "value").orderBy("term")
    listed = found.join(chosen, [*group, "n", "lang_n"]).withColumn("place", F.row_number().over(alike))
    return (
        listed.where(F.col("place") <= LISTED_TERMS)
        .withColumn("rank", (F.col("before") + F.col("place")).cast("int"))
        .where(F.col("rank") <= LISTED_TERMS)
        .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def _source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    # The result has a row for every two sources of a language, so a row for each source is small beside it.
    sources: dict[str, dict[str, int]] = defaultdict(dict)
    kept: dict[str, int] = {}
    for row in groups.collect():
        sources[row["lang"]][row["source"]] = row["total"]
        kept[row["lang"]] = row["n_kept"]
    shared = groups.sparkSession.sparkContext.broadcast((dict(sources), kept))

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n_kept = shared.value
        places = {lang: {source: i for i, source in enumerate(found)} for lang, found in totals.items()}
        sums = {}
        for batch in batches:
            for lang, counts, n_terms in zip(*(column.to_pylist() for column in batch.columns)):
                if lang not in sums:
                    size = len(places[lang])
                    sums[lang] = np.zeros((size, size), np.int64), [], []
                sums[lang][1].append(counts)
                sums[lang][2].append(n_terms)
                if len(sums[lang][1]) * len(places[lang]) >= MATRIX_CELLS:
                    add(lang, *sums[lang], totals[lang], n_kept[lang], places[lang])
        for lang in sums:
            add(lang, *sums[lang], totals[lang], n_kept[lang], places[lang])
            names = pa.array(list(places[lang]), pa.string())
            for at, name in enumerate(places[lang]):
                columns = [pa.array([lang] * len(names)), pa.array([name] * len(names)), names, pa.array(sums[lang][0][at])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    def add(lang: str, sums: np.ndarray, cells: list, n_terms: list, totals: dict, n_kept: int, places: dict) -> None:
        """Add the differences of all pairs of sources over some cells, and forget these."""
        if not cells:
            return
        counts = np.zeros((len(cells), len(places)), np.int64)
        for row, cell in enumerate(cells):
            for count in cell:
                counts[row, places[count["source"]]] = count["n"]
        shares = _exact_shares(counts, np.array(list(totals.values()), np.int64) + PRIOR * n_kept)
        weights = np.array(n_terms, np.int64)
        for at in range(len(places)):
            sums[at] += weights @ np.abs(shares - shares[:, at : at + 1])
        cells.clear()
        n_terms.clear()

    cells = terms.where("term is not null").groupBy("lang", "counts").agg(F.count("*").alias("n_terms"))
    found = cells.mapInArrow(distances, "lang string, source string, item string, value long")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
    summed = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        pairs.join(summed, ["lang", "source", "item"], "left")
        .withColumn("value", F.coalesce("value", F.lit(0)))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    )
