"""Links between near-equal embeddings, by products of int8 codes.

Vectors are scaled to length one and coded as int8 with a scale of their own.
The length of what the coding leaves out bounds how far a product of codes can
lie from the true cosine, so a pair is settled by the product alone unless the
threshold falls within that bound; only such pairs are recomputed in double
precision.  Tiles of a bounded number of vectors are compared two at a time.  A
task returns, for each vector, how many it links with and one member of its
group, never the pairs, so dense groups stay as small as sparse ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.operators.graph import component_ids
from taxilens.session import ensure_checkpoint_dir

TILE_ROWS = 8192
BLOCK_ROWS = 512
ROUNDING = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, scales, and the exact length of each vector's coding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes, scale, error


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of nodes ``a[i]`` and ``b[i]``; a label is its group's smallest node."""
    while len(a):
        high, low = np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(deeper := labels[labels], labels):
            labels[:] = deeper


def compare_tiles(a: np.ndarray, b: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Link counts and group labels of the vectors of two tiles, or of one with itself.

    Nodes are numbered through ``a`` and then ``b``.  With ``b`` None each
    vector is compared with the others of its own tile.
    """
    unit_a = a / np.linalg.norm(a, axis=1, keepdims=True)
    unit_b = unit_a if b is None else b / np.linalg.norm(b, axis=1, keepdims=True)
    codes_a, scale_a, error_a = quantise(unit_a)
    codes_b, scale_b, error_b = (codes_a, scale_a, error_a) if b is None else quantise(unit_b)
    # Products of codes are sums below 2^24 for up to 1040 dimensions: exact in single precision.
    right = (codes_b * scale_b[:, None]).astype(np.float32).T.copy()
    n, first_b = len(a), 0 if b is None else len(a)
    links = np.zeros(n + (0 if b is None else len(b)), np.int64)
    labels = np.arange(len(links))
    worst_b = error_b.max()
    for at in range(0, n, BLOCK_ROWS):
        rows = slice(at, min(n, at + BLOCK_ROWS))
        near = (codes_a[rows] * scale_a[rows, None]).astype(np.float32) @ right
        # |x.y - x'.y'| <= |x - x'| + |y - y'| + |x - x'| |y - y'| for unit x and y.
        bound = error_a[rows] + worst_b + error_a[rows] * worst_b + ROUNDING
        possible = near >= (threshold - bound)[:, None].astype(np.float32)
        if b is None:
            possible[np.arange(rows.stop - at), np.arange(at, rows.stop)] = False
        if not possible.any():
            continue
        unsure = possible & (near < (threshold + bound)[:, None].astype(np.float32))
        linked = possible & ~unsure
        i, j = np.nonzero(unsure)
        for k in range(0, len(i), 1 << 17):
            x, y = i[k : k + (1 << 17)], j[k : k + (1 << 17)]
            linked[x, y] = np.einsum("ij,ij->i", unit_a[at + x], unit_b[y]) >= threshold
        links[rows] += linked.sum(axis=1)
        if b is not None:
            links[n:] += linked.sum(axis=0)
        # One link per row and per column joins most groups; then the links still between groups.
        any_row, any_column = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        _merge(labels, any_row + at, linked[any_row].argmax(axis=1) + first_b)
        _merge(labels, linked[:, any_column].argmax(axis=0) + at, any_column + first_b)
        linked &= labels[rows][:, None] != labels[first_b:][None, :]
        i, j = np.nonzero(linked)
        _merge(labels, i + at, j + first_b)
    return links, labels


def _pack(key: tuple, table: pa.Table) -> pa.Table:
    numbers = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return pa.table(
        {
            "dims": pa.array([key[0].as_py()], pa.int32()),
            "tile": pa.array([key[1].as_py()], pa.int64()),
            "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
            "data": pa.array([numbers.tobytes()], pa.binary()),
        }
    )


def _comparer(threshold: float, kind: type):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dims, same, ids_a, data_a, ids_b, data_b = (batch.column(c)[row].as_py() for c in range(6))
                ids = np.frombuffer(ids_a, np.int64)
                a = np.frombuffer(data_a, kind).astype(np.float64).reshape(-1, dims)
                b = None
                if not same:
                    ids = np.concatenate((ids, np.frombuffer(ids_b, np.int64)))
                    b = np.frombuffer(data_b, kind).astype(np.float64).reshape(-1, dims)
                links, labels = compare_tiles(a, b, threshold)
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found]), pa.array(links[found]), pa.array(ids[labels[found]])], ["id", "links", "peer"]
                )

    return compare


def embedding_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """Near-equal vectors by cosine similarity of at least ``threshold``.

    Returns one row per row of ``vectors``: ``id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (whether that is its own id).  Vectors that are null, empty, zero,
    or hold null or non-finite components link with nothing, nor do vectors of
    different lengths or rows without an id; these rows are kept.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kind = np.float32 if "float" in vectors.schema[vector_col].dataType.simpleString() else np.float64
    numbers = F.col(vector_col).cast("array<float>" if kind is np.float32 else "array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = {r.dims: r.n for r in usable.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return rows.select(
            "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    tiles_of = F.create_map(*(F.lit(x) for d, n in sizes.items() for x in (d, math.ceil(n / TILE_ROWS))))
    dims = F.size("vector")
    packed = (
        usable.withColumn("dims", dims)
        .withColumn("tile", F.pmod(F.xxhash64("id"), tiles_of[dims]))
        .groupBy("dims", "tile")
        .applyInArrow(_pack, "dims int, tile long, ids binary, data binary")
        .checkpoint()
    )
    left = packed.withColumn("other", F.explode(F.sequence("tile", tiles_of[F.col("dims")] - 1)))
    right = packed.select("dims", F.col("tile").alias("other"), F.col("ids").alias("ids_b"), F.col("data").alias("data_b"))
    same = F.col("tile") == F.col("other")
    pairs = left.join(right, ["dims", "other"]).select("dims", same.alias("same"), "ids", "data", "ids_b", "data_b")
    found = (
        pairs.repartition(F.xxhash64("ids", "ids_b"))
        .mapInArrow(_comparer(threshold, kind), "id long, links long, peer long")
        .checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = component_ids(found, "id", "peer").withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return (
        rows.select("id")
        .join(links.join(groups, "id", "left"), "id", "left")
        .select(
            "id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
