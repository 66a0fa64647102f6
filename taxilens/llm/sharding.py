"""Assign rows to storage shards by a weighted hash tree.

The shards are leaves of a tree of regions and racks.  A row descends it level
by level; at each level every child draws ``-ln(u) / weight`` with a hash of
the row's key and the child's name as ``u``, and the smallest draw wins.  A
child is therefore chosen in proportion to its weight, and when one child's
weight changes only rows entering or leaving that child move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.ranks import shuffled_offsets

Tree = dict[str, dict[str, dict[int, float]]]

REGION_RACKS = 2
RACK_SHARDS = 2


def shard_tree(shards: int, built: int = 8) -> Tree:
    """Equal shards ``0 .. shards - 1`` as regions of racks of shards.

    The first ``built`` shards fill regions of two racks of two shards.  Every
    further shard opens a region of its own, so adding one changes no weight
    but its own and takes rows only into itself.
    """
    tree: Tree = {}
    per_region = REGION_RACKS * RACK_SHARDS
    for shard in range(shards):
        if shard < built:
            region, rack = f"region{shard // per_region}", f"rack{shard % per_region // RACK_SHARDS}"
        else:
            region, rack = f"added{shard}", "rack0"
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _descend(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The result of the child with the smallest draw; children that weigh nothing are left out."""
    draws = []
    for name, weight, result in children:
        if weight > 0:
            u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(u) / F.lit(weight)).alias("draw"), F.lit(name).alias("name"), result.alias("to")))
    if not draws:
        raise ValueError("no shard has a weight above zero")
    return draws[0]["to"] if len(draws) == 1 else F.least(*draws)["to"]


def tree_shard(key: Column, tree: Tree) -> Column:
    """Shard of a key: region, then rack, then shard, each by a weighted hash draw."""
    regions = []
    for region, racks in tree.items():
        within = []
        for rack, shards in racks.items():
            place = f"{region}/{rack}"
            leaves = [(f"{place}/{shard}", weight, F.lit(shard)) for shard, weight in shards.items()]
            if weight := sum(shards.values()):
                within.append((place, weight, _descend(key, leaves)))
        if within:
            regions.append((region, sum(w for _, w, _ in within), _descend(key, within)))
    return _descend(key, regions)


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document, by its id and the number of shards alone.

    Returns one row per row of ``docs``: ``id``, ``size`` (UTF-8 bytes of the
    text, none for null, plus 1), ``text_crc32``, ``shard``, ``slot`` (place in
    the shard, without gaps from 0) and ``grown_shard`` (its shard once there
    is one more).  Rows without an id share one shard; rows that repeat an id
    stay together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col("id")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).select(
        "*",
        tree_shard(key, shard_tree(shards)).alias("shard"),
        tree_shard(key, shard_tree(shards + 1)).alias("grown_shard"),
        F.xxhash64(F.lit("slot"), key).alias("_order"),
    )
    placed = shuffled_offsets(rows, "shard", "_order", F.lit(1).cast("long"), "slot", ["id", "size", "text_crc32"])
    return placed.drop("_order")
