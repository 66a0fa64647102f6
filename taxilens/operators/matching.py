"""Find rows that may equal others without shuffling the rows that can't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashes are told apart by this many of their bits: 2**20 words of 64 flags at most.
FLAG_BITS = 26


def flag_candidates(rows: DataFrame, wanted: DataFrame, hash_col: str = "_hash", flag: str = "_candidate") -> DataFrame:
    """Add ``flag``: true where the hash is among those of ``wanted``, and by chance for a few others.

    The hashes of ``wanted`` become flags in a table whose size has a bound,
    which is broadcast, so ``rows`` stay where they are.  Rows without the flag
    equal no wanted row; those with it are still to be compared.
    """
    word = F.expr(f"shiftrightunsigned({hash_col}, {64 - FLAG_BITS + 6})")
    place = F.expr(f"cast(shiftrightunsigned({hash_col}, {64 - FLAG_BITS}) & 63 AS int)")
    places = wanted.select(word.alias("_word"), place.alias("_place"))
    flags = places.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_flags"))
    found = rows.join(F.broadcast(flags), word == F.col("_word"), "left")
    return found.withColumn(flag, F.coalesce(F.getbit("_flags", place) == 1, F.lit(False))).drop("_word", "_flags")
