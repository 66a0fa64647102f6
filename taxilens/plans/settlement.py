"""Refunds matched to the charges that they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.operators.matching import flag_candidates

AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
COPIES_AT_ONCE = 10_000


def settle_refunds(trips: DataFrame) -> DataFrame:
    """``trips`` without refunds and the charges they cancel, each refund cancelling one charge.

    A refund has a negative ``total_amount``.  It cancels a charge that equals it
    in all columns, nulls included, but has every amount with the other sign.
    Records that could take part in the same pair differ in nothing else, so how
    many there are of each sign says how many are left, and which doesn't
    matter.  Repeats are counted before they are shuffled, so a record may
    repeat any number of times.  Records that no refund can cancel are passed on
    where they are read.  ``unmatched_refund`` marks refunds that are left.
    """
    total = F.col("total_amount")
    sign = F.when(total > 0, 1).when(total < 0, -1).otherwise(0)
    # Subtracted from zero, so that no negative zero appears.
    charged = {c: F.when(total < 0, F.lit(0.0) - F.col(c)).otherwise(F.col(c)) for c in AMOUNTS}
    hashed = trips.withColumn("_hash", F.xxhash64(*(charged.get(c, F.col(c)) for c in trips.columns)))
    flagged = flag_candidates(hashed, hashed.where(total < 0))
    # Adding zero turns a negative zero into zero, as grouping does.
    zero = {f.name: F.col(f.name) + F.lit(0.0) for f in trips.schema if isinstance(f.dataType, T.DoubleType)}
    others = flagged.where(~F.col("_candidate")).withColumns(zero).select(*trips.columns, F.lit(False).alias("unmatched_refund"))
    counted = (
        flagged.where("_candidate")
        .withColumns({"_sign": sign, **charged})
        .groupBy(*trips.columns, (F.col("_sign") != 0).alias("_settles"))
        .agg(F.sum("_sign").alias("_surplus"), F.count("*").alias("_rows"))
        .withColumn("unmatched_refund", F.col("_surplus") < 0)
        .withColumn("_left", F.when(F.col("_settles"), F.abs("_surplus")).otherwise(F.col("_rows")))
        .where("_left > 0")
    )
    refunded = {c: F.when(F.col("unmatched_refund"), F.lit(0.0) - F.col(c)).otherwise(F.col(c)) for c in AMOUNTS}
    batches = F.sequence(F.lit(0).cast("long"), F.col("_left") - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    settled = (
        counted.withColumn("_from", F.explode(batches))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.least(F.lit(COPIES_AT_ONCE), F.col("_left") - F.col("_from")).cast("int"))))
        .withColumns(refunded)
        .select(*trips.columns, "unmatched_refund")
    )
    return others.unionByName(settled)
