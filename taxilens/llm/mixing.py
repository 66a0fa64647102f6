"""Mix sources to target weights, dealt out to shards by a splitting tree.

Each source is a stream of its documents in a pseudo-random order, repeated
once if needed, cut into blocks of a fixed number of words.  Its target fixes
how many blocks it gives.  The quotas of all sources are split between the two
halves of the shards, then again within each half: a multivariate
hypergeometric draw, as if all blocks had been shuffled and dealt out, though
only one number per source and shard is ever handled.  Every shard then takes
its own run of each source's blocks, and its rows in an order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.ranks import one_row_per_id, shuffled_offsets
from taxilens.llm.words import WORD_PATTERN
from taxilens.session import ensure_checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 100_000
SPLITS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words wanted from each source, for one row ``(source, source_size)`` per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``MOST_REPEATS`` times its
    source; what is cut off goes to the others by weight.  The level
    ``target / weight`` of the sources that are not cut follows from running
    sums over the sources, ordered by the level at which each is cut: it is
    the highest level that any split into cut and uncut sources gives.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(MOST_REPEATS))
    everything = Window.partitionBy()
    by_cut = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cut.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cut.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "limit", "level")
    )


def hypergeometric(u: Column, marked: Column, total: Column, drawn: Column) -> Column:
    """How many of ``drawn`` items are marked, as an inverse of the distribution at ``u``.

    Outcomes are taken upwards from the likeliest and then downwards, with
    weights from the ratio of neighbours, so nothing overflows.  Outcomes over
    12 standard deviations off weigh less than double precision resolves.
    """
    marked, total, drawn = (x.cast("double") for x in (marked, total, drawn))
    low, high = F.greatest(F.lit(0.0), drawn - total + marked), F.least(drawn, marked)
    mode = F.least(high, F.greatest(low, F.floor((drawn + 1) * (marked + 1) / (total + 2)).cast("double")))
    spread = F.sqrt(drawn * marked / F.greatest(total, F.lit(1.0)))
    reach = F.ceil(spread * 12 + 30)
    steps = F.concat(
        F.sequence(F.lit(0).cast("long"), F.least((high - mode).cast("long"), reach)),
        F.slice(F.sequence(F.lit(0).cast("long"), -F.least((mode - low).cast("long"), reach)), 2, 1 << 30),
    )

    def upward(k: Column) -> Column:
        return (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))

    def state(up: Column, down: Column, left: Column, got: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), left.alias("left"), got.cast("double").alias("got"))

    def walk(amount: Column) -> Column:
        """Take each outcome's weight from ``amount``; the first that uses it up is drawn."""

        def step(at: Column, move: Column) -> Column:
            k = mode + move
            down = F.when(move < 0, at["down"] / upward(k)).otherwise(at["down"])
            weight = F.when(move < 0, down).otherwise(at["up"])
            up = F.when(move >= 0, at["up"] * upward(k)).otherwise(at["up"])
            left = at["left"] - weight
            return state(up, down, left, F.when((at["left"] > 0) & (left <= 0), k).otherwise(at["got"]))

        return F.aggregate(steps, state(F.lit(1.0), F.lit(1.0), amount, mode), step)

    weight_of_all = -walk(F.lit(0.0))["left"]
    return walk(weight_of_all * u)["got"].cast("long")


def split_quotas(quotas: DataFrame, splits: int = SPLITS, seed: int = 0) -> DataFrame:
    """Deal out each source's blocks to ``2 ** splits`` shards of equal size.

    ``quotas`` has one row ``(source, blocks)`` per source.  Returns ``source``
    and ``runs``: for every shard in turn, the block at which its run ends.
    """
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("place", "blocks"))).alias("quota"))
    nodes = nodes.select(F.lit(0).cast("long").alias("shard"), F.transform("quota", lambda q: q["blocks"]).alias("quota"))
    zero = F.lit(0).cast("long")

    def total(quota: Column) -> Column:
        return F.aggregate(quota, zero, lambda a, q: a + q)

    for level in range(splits):

        def draw(state: Column, blocks: Column) -> Column:
            name = F.xxhash64(F.lit(seed), F.lit(level), "shard", F.size(state["taken"]))
            u = (F.shiftrightunsigned(name, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            got = hypergeometric(u, blocks, state["rest"], state["room"])
            return F.struct(
                (state["rest"] - blocks).alias("rest"),
                (state["room"] - got).alias("room"),
                F.concat(state["taken"], F.array(got)).alias("taken"),
            )

        # An odd block goes to either half in turn.
        room = F.floor((total(F.col("quota")) + F.pmod("shard", F.lit(2))) / 2).cast("long")
        start = F.struct(
            total(F.col("quota")).alias("rest"), room.alias("room"), F.array().cast("array<bigint>").alias("taken")
        )
        halves = nodes.withColumn("first", F.aggregate("quota", start, draw, lambda s: s["taken"]))
        second = F.zip_with("quota", "first", lambda q, f: q - f)
        nodes = halves.select("shard", F.posexplode(F.array("first", second)).alias("half", "quota")).select(
            (F.col("shard") * 2 + F.col("half")).alias("shard"), "quota"
        )
    dealt = nodes.select("shard", F.posexplode("quota").alias("at", "n"))
    upto = F.sum("n").over(Window.partitionBy("at").orderBy("shard"))
    runs = (
        dealt.withColumn("upto", upto)
        .groupBy((F.col("at") + 1).alias("place"))
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("shard", "upto"))), lambda r: r["upto"]).alias("runs"))
    )
    return quotas.join(runs, "place").select("source", "runs")


def draw_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = BLOCK_WORDS,
    splits: int = SPLITS,
    seed: int = 0,
) -> DataFrame:
    """What the mix takes from every document.

    Returns one row per row of ``docs``: ``id``, ``size`` (words of its text,
    none for null), ``source_size``, ``target`` (of its source) and ``draws``:
    for each time the mix takes the document, ``shard`` and ``position``, the
    sort key of its place in the shard.  A source gives its target to within
    half a document.  A null source is a source of its own.  Documents without
    words may be drawn too and add nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")
    ).withColumn("order", F.xxhash64(F.lit(seed), "id"))
    rows = rows.checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.col("target") / block_words).cast("long")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    plan = source_targets(sizes).withColumn("blocks", blocks).withColumn("place", place).checkpoint()
    runs = split_quotas(plan.select("source", "place", "blocks"), splits, seed)
    plan = plan.join(
        runs.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))
    ).select(F.col("source").alias("s"), "source_size", "target", "runs")

    def drawn(repeat: int) -> Column:
        start = F.col("start") + F.col("source_size") * repeat
        block = F.floor(start / block_words)
        shard = F.size(F.filter("runs", lambda upto: upto <= block))
        taken = start * 2 + F.col("size") <= F.col("target") * 2
        return F.when(taken, F.struct(shard.alias("shard"), F.xxhash64(F.lit(seed), "id", F.lit(repeat)).alias("position")))

    draws = F.filter(F.array(*map(drawn, range(MOST_REPEATS))), lambda d: d.isNotNull())
    return (
        shuffled_offsets(rows, "source", "order", F.col("size"), "start", ["id", "size"])
        .join(plan, F.col("source").eqNullSafe(F.col("s")))
        .select("id", "size", "source_size", "target", draws.alias("draws"))
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: ``docs`` with each document as often as it is drawn.

    Rows come partitioned by shard and shuffled within it.  Rows without an id
    are never drawn.  Rows with equal ids count as copies: one of them stands
    for all, as often as they are drawn together.
    """
    draws = draw_mix(docs, id_col, text_col, source_col, **options).select("id", F.explode("draws").alias("draw"))
    rows = one_row_per_id(docs, id_col).select(F.col(id_col).alias("id"), F.struct("*").alias("doc"))
    return (
        rows.join(draws, "id").repartition(F.col("draw.shard")).sortWithinPartitions("draw.position").select("doc.*")
    )
