"""Running sums in a pseudo-random order and single rows per id, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_BITS = 10


def shuffled_offsets(rows: DataFrame, group: str, order: str, amount: Column, name: str, ties: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``order`` is an evenly spread 64-bit hash; rows are taken by it, then by
    ``ties``.  Each group is cut into 2^``PIECE_BITS`` pieces by the leading
    bits of the hash.  A table of one sum per group and piece gives where each
    piece begins, and a window inside the piece does the rest, so the largest
    task holds a thousandth of the largest group.  The cut changes no result.
    """
    rows = rows.withColumn("_piece", F.shiftright(order, 64 - PIECE_BITS)).withColumn("_amount", amount)
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        rows.groupBy(group, "_piece")
        .agg(F.sum("_amount").alias("_sum"))
        .select(F.col(group).alias("_group"), F.col("_piece").alias("_at"), F.sum("_sum").over(before).alias("_start"))
    )
    within = (
        Window.partitionBy(group, "_piece").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    zero = F.lit(0).cast("long")
    inside = rows.withColumn("_inside", F.coalesce(F.sum("_amount").over(within), zero))
    return (
        inside.join(pieces, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_at")))
        .withColumn(name, F.coalesce("_start", zero) + F.col("_inside"))
        .drop("_piece", "_amount", "_group", "_at", "_start", "_inside")
    )


def one_row_per_id(rows: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with one row of each id left, and all rows without an id.  Only repeated ids are shuffled whole."""
    repeated = rows.groupBy(id_col).count().where("count > 1").select(id_col)
    single = rows.join(repeated, id_col, "left_anti")
    return single.unionByName(rows.join(repeated, id_col, "left_semi").dropDuplicates([id_col])).select(rows.columns)
