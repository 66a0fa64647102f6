"""Document quality by rules that vote, weighed by how well they agree.

Every rule looks at one property of a text and votes good, bad or abstains.
Expectation maximisation estimates, without labels, how often each rule votes
either way on good and on bad documents, and each document gets the probability
that it is good given its votes.  Votes are counted per pattern over all
documents first, so the estimation handles at most 3^rules rows however large
the corpus is.  What is bad must show in several documents and ways: a corpus
of a few hundred rows may be too small to tell.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import WORD_PATTERN
from taxilens.session import ensure_checkpoint_dir

WINDOW = 5
GAPS = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
VOTES = (-1, 0, 1)
STEPS = 200
SMOOTHING = 1.0
# Where estimation starts: most documents are good, and a bad vote is rare on
# them, while a good vote says little.
GOOD_AT_START = 0.9
CHANCES_AT_START = {-1: (0.01, 0.3), 0: (0.39, 0.25), 1: (0.6, 0.45)}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in ``WINDOW``-word windows found twice or more in ``words``."""

    def covered(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(keyed, among_sorted)

    def among_sorted(keyed: Column) -> Column:
        same = F.filter(
            keyed,
            lambda w, j: (F.get(keyed, j - 1)["h"] == w["h"]) | (F.get(keyed, j + 1)["h"] == w["h"]),
        )
        return _let(F.sort_array(F.transform(same, lambda w: w["i"])), union_length)

    def union_length(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, r: a + r)

    def windows(word: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word) - WINDOW)
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(WINDOW))))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return F.when(F.size(words) > WINDOW, _let(F.transform(words, lambda w: F.xxhash64(w)), windows)).otherwise(0)


def text_measures(text: Column) -> Column:
    """What the rules look at, as a struct of whole numbers; null texts have no words."""
    whole = F.coalesce(text, F.lit(""))
    text = F.btrim(whole, F.lit(SPACES))
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, GAPS))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measured(w: Column, line: Column) -> Column:
        def count(kind: str) -> Column:
            return F.char_length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")

        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            count(SYMBOLS).alias("n_symbols"),
            (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            F.size(line).cast("long").alias("n_lines"),
            F.size(F.filter(w, lambda x: ~x.rlike(r"\p{L}"))).cast("long").alias("n_bare_words"),
            count(r"\p{Lu}").alias("n_capitals"),
            count("!?").alias("n_exclaims"),
            count(".,;:").alias("n_stops"),
        )

    parts = F.struct(words.alias("words"), lines.alias("lines"))
    return _let(parts, lambda p: measured(p["words"], p["lines"]))


def _vote(bad: Column, good: Column | None = None) -> Column:
    """-1 if ``bad``, else 1 if ``good``, else 0: the rule abstains."""
    vote = F.when(bad, -1)
    return (vote if good is None else vote.when(good, 1)).otherwise(0)


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on a document's measures: 1 good, -1 bad, 0 abstains."""
    words = m["n_words"]
    return {
        "symbols": _vote(m["n_symbols"] * 10 > words),
        "capitals": _vote(m["n_capitals"] * 2 > m["word_chars"]),
        "exclaims": _vote(m["n_exclaims"] * 5 > words),
        "same_lines": _vote((m["n_lines"] >= 3) & (m["n_dup_lines"] * 2 > m["n_lines"])),
        "same_words": _vote((words >= 20) & (m["n_distinct_words"] * 10 < words)),
        "same_passages": _vote(m["n_repeat_words"] * 5 > words),
        "bare_words": _vote(m["n_bare_words"] * 4 > words),
        "word_length": _vote(~m["word_chars"].between(words * 2, words * 15), m["word_chars"].between(words * 4, words * 7)),
        "sentences": _vote(m["n_stops"] * 2 > words, m["n_stops"].between(words / 50, words / 4)),
    }


def rate_patterns(patterns: DataFrame) -> DataFrame:
    """Probability of being good for each pattern of votes.

    ``patterns`` has one row ``(votes, n)`` per pattern: at most 3^rules, so
    they fit one row, in which all steps of the estimation run.  A state holds
    the share of good documents and, per rule and vote, the vote's probability
    on good and on bad documents.
    """
    rules = len(rule_votes(F.col("m")))
    slots = F.sequence(F.lit(0), F.lit(3 * rules - 1))

    def state(share: Column, good: Column, bad: Column) -> Column:
        return F.struct(share.alias("share"), good.alias("good"), bad.alias("bad"))

    def rating(p: Column, weights: Column, odds: Column) -> Column:
        """From the log odds of a good document and what each vote adds to them."""
        total = odds
        for r in range(rules):
            total = total + F.get(weights, p["votes"][r] + (3 * r + 1))
        return 1 / (1 + F.exp(-total))

    def rated(all_patterns: Column, now: Column) -> Column:
        weights = F.zip_with(now["good"], now["bad"], lambda g, b: F.log(g / b))
        odds = F.log(now["share"] / (1 - now["share"]))
        bound = F.struct(weights.alias("weights"), odds.alias("odds"))
        return _let(
            bound,
            lambda w: F.transform(
                all_patterns,
                lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"), rating(p, w["weights"], w["odds"]).alias("good")),
            ),
        )

    def add(items: Column, amount) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda total, p: total + amount(p))

    def step(all_patterns: Column, now: Column) -> Column:
        def update(p: Column) -> Column:
            def chance(of, total: Column) -> Column:
                def slot(i: Column) -> Column:
                    rule, vote = F.floor(i / 3).cast("int"), i % 3 - 1
                    hit = add(p, lambda x: F.when(F.get(x["votes"], rule) == vote, of(x)).otherwise(0.0))
                    return (hit + SMOOTHING) / (total + 3 * SMOOTHING)

                return F.transform(slots, slot)

            good, bad = lambda x: x["n"] * x["good"], lambda x: x["n"] * (1 - x["good"])
            sums = F.struct(add(p, good).alias("good"), add(p, bad).alias("bad"))
            return _let(
                sums,
                lambda t: state(
                    (t["good"] + SMOOTHING) / (t["good"] + t["bad"] + 2 * SMOOTHING),
                    chance(good, t["good"]),
                    chance(bad, t["bad"]),
                ),
            )

        return _let(rated(all_patterns, now), update)

    first = [F.array(*(F.lit(CHANCES_AT_START[v][side]) for _ in range(rules) for v in VOTES)) for side in (0, 1)]
    start = state(F.lit(GOOD_AT_START), *first)
    gathered = patterns.groupBy().agg(F.collect_list(F.struct("votes", "n")).alias("all"))
    found = gathered.select(
        "all", F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, lambda now, _: step(F.col("all"), now)).alias("end")
    )
    return found.select(F.explode(rated(F.col("all"), F.col("end"))).alias("p")).select("p.votes", F.col("p.good").alias("quality"))


def _judged(docs: DataFrame, text_col: str) -> DataFrame:
    measured = docs.withColumn("measures", text_measures(F.col(text_col)))
    return measured.withColumn("votes", F.array(*rule_votes(F.col("measures")).values()))


def _verdict(judged: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``quality`` and ``kept``; the ratings are few enough to broadcast.

    Votes of documents that fail the base rule tell nothing about the others
    and are left out of the estimation; such a document has quality 0.
    """
    words, repeated = F.col("measures")["n_words"], F.col("measures")["n_repeat_words"]
    judged = judged.withColumn("base_failed", (words < 10) | (repeated * 100 > words * 20))
    patterns = judged.where("not base_failed").groupBy("votes").agg(F.count("*").alias("n"))
    quality = F.when(F.col("base_failed"), 0.0).otherwise(F.col("quality"))
    return (
        judged.join(F.broadcast(rate_patterns(patterns).checkpoint()), "votes", "left")
        .withColumn("quality", quality)
        .withColumn("kept", F.col("quality") >= 0.5)
    )


def document_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, votes and verdict of every document.

    Returns one row per row of ``docs``: ``id``, ``measures``, ``votes`` (in the
    order of :func:`rule_votes`), ``base_failed`` (under ten words, or more than
    a fifth of them in repeated windows), ``quality`` (probability of being
    good) and ``kept``.  Null, empty and blank texts have no words and fail.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    judged = _judged(rows, "text").drop("text").checkpoint()
    return _verdict(judged).select("id", "measures", "votes", "base_failed", "quality", "kept")


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that :func:`document_quality` rejects, columns unchanged."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    judged = _judged(rows, "text")
    return _verdict(judged).where("kept").select("doc.*")
