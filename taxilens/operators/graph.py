"""Iterative graph algorithms on the zone trip graph, as DataFrame jobs.

The graph comes from the trips by one aggregation: an edge per observed
(pickup id, dropoff id) pair with its trip count, so its size is bounded by
the square of the number of zone ids however many trips there are.  Each
iteration is a join of the current node values with the edges followed by an
aggregation per node.  Lineage is cut with ``DataFrame.checkpoint`` (reliable
storage under the session's checkpoint folder), so a lost executor costs one
iteration's recomputation at most, and plan size stays flat.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.session import ensure_checkpoint_dir


def trip_pairs(trips: DataFrame) -> DataFrame:
    """Trips per pickup and dropoff id, nulls included, stored so that the trips are read once."""
    return _cut(trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("w")))


def trip_nodes(pairs: DataFrame) -> DataFrame:
    """Every non-null pickup or dropoff id: one ``node`` column."""
    ids = pairs.select(F.explode(F.array("PULocationID", "DOLocationID")).alias("node"))
    return ids.where(F.col("node").isNotNull()).distinct()


def trip_edges(pairs: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` with weight ``w`` = trips on that pair."""
    return pairs.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).select(
        F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"), "w"
    )


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 10,
    edges_per_partition: int = 2_000_000,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread to all nodes.

    The fixed point ``rank = (1-d)/N + d * (sum rank(u) w(u,v)/W(u) + dangling/N)``
    has uniform teleport and dangling terms, so it is proportional to the
    solution of ``x = 1/N + d * sum x(u) w(u,v)/W(u)``.  Iterating that form
    needs no global sum per step (only a join and a per-node aggregation);
    the ranks are ``x`` normalised to sum to 1.  Iteration runs in blocks of
    ``check_every`` steps, with a known-rate extrapolation between blocks
    (see :func:`_extrapolate`), and stops when the largest relative change of
    the normalised vector over a block falls below ``tolerance``.  Returns
    ``(node, rank)``.
    """
    nodes = _cut(nodes.select("node"))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    weighted = edges.join(out_weight, "src").select(
        "src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p")
    )
    # A zero-weight self link per node makes every node a destination, so a
    # step is one join and one aggregation with no join back to the nodes.
    anchors = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    links = weighted.unionByName(anchors)
    # Partition the links by destination once, sized by their count, and keep
    # them cached (a cached frame keeps its partitioning; a checkpoint does
    # not).  Every step's aggregation by destination reuses that partitioning,
    # so an iteration is one narrow stage with no exchange.  The links are
    # small and are recomputed from the edges if an executor is lost.
    parts = max(1, math.ceil(links.count() / edges_per_partition))
    links = links.repartition(parts, "dst").persist()
    links.count()
    base = F.lit(1.0 / n)

    def step(x: DataFrame) -> DataFrame:
        return (
            links.join(x.select(F.col("node").alias("src"), "x"), "src")
            .groupBy("dst")
            .agg((base + F.sum(F.col("x") * F.col("p"))).alias("x"))
            .withColumnRenamed("dst", "node")
        )

    x = _cut(nodes.select("node", base.alias("x")))
    block, extrapolate, last_change = 0, True, float("inf")
    while True:
        previous = x
        for _ in range(check_every - 1):
            x = step(x)
        before_last, x = x, step(x)
        block += 1
        if extrapolate and block >= 2:
            x = _extrapolate(x, before_last, damping)
        x = _cut(x)
        change = _normalised_change(x, previous)
        if change is None or change < tolerance:
            break
        if change > last_change:
            extrapolate = False
        last_change = change
    links.unpersist()
    total = x.select(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def _extrapolate(x: DataFrame, before: DataFrame, damping: float) -> DataFrame:
    """Remove the error part that shrinks by exactly ``damping`` per step.

    Components of the error on closed groups of zones (eigenvalue 1 of the
    transition matrix) decay by exactly the damping factor each iteration,
    which is what makes plain iteration slow on a reducible trip graph.
    Knowing that rate, ``x + (x - before) * d / (1 - d)`` cancels them.  It
    enlarges faster-decaying parts, which the following iterations damp; the
    caller stops extrapolating if a block ever ends with a larger change.
    """
    gain = damping / (1.0 - damping)
    prior = before.select("node", F.col("x").alias("_before"))
    return x.join(prior, "node").select(
        "node", (F.col("x") + (F.col("x") - F.col("_before")) * F.lit(gain)).alias("x")
    )


def _normalised_change(x: DataFrame, previous: DataFrame) -> float | None:
    """Largest relative difference between two vectors, each scaled to sum 1."""
    scale = x.select(F.sum("x")).scalar(), previous.select(F.sum("x")).scalar()
    both = x.join(previous.select("node", F.col("x").alias("_before")), "node")
    a, b = F.col("x") / scale[0], F.col("_before") / scale[1]
    return both.select(F.max(F.abs(a - b) / a)).first()[0]


def component_ids(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """Smallest node id of each node's undirected component, for nodes with edges.

    Alternating star contraction: a large star links every larger neighbour of
    a node to the smallest neighbour, a small star does so for the node and its
    smaller ones.  Each pass halves long chains, so the number of passes grows
    with the logarithm of the graph, and it ends when every node points at its
    component's smallest id.  A node with very many neighbours is aggregated
    before the shuffle and joined by a splittable join.  Self links and edges
    with a null end are ignored.  Returns ``(node, component)``.
    """
    links = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))
    )
    links = _cut(links.distinct())
    state = _link_state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = _cut(small.where("u != v").distinct())
        before, state = state, _link_state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _link_state(links: DataFrame) -> tuple:
    """Row count and an order-free digest: equal for equal sets of links."""
    digest = F.bit_xor(F.xxhash64("u", "v"))
    return tuple(links.agg(F.count("*"), digest, F.sum(F.hash("v", "u").cast("long"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its undirected component."""
    found = component_ids(edges)
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def hop_distances(nodes: DataFrame, edges: DataFrame, source) -> DataFrame:
    """Fewest directed hops from ``source`` to each reachable node (breadth-first).

    Each round expands the current frontier by one hop and keeps the nodes not
    reached before.  Returns ``(node, hops)``; empty if ``source`` is not a node.
    """
    links = _cut(edges.select("src", "dst").distinct())
    reached = _cut(nodes.where(F.col("node") == F.lit(source)).select("node", F.lit(0).alias("hops")))
    frontier = reached
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        step = (
            links.join(frontier.select(F.col("node").alias("src")), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .select("node", F.lit(hops).alias("hops"))
        )
        frontier = _cut(step)
        reached = _cut(reached.unionByName(frontier))
    return reached
