"""Late records that correct stored trips.

A meter that resends a trip with other amounts makes a record that equals no
stored one, yet it is the same trip.  Such records have the vendor, pickup time
and zones of a stored trip and differ from it in a few other columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.plans.incremental import new_delivery_rows
from taxilens.session import ensure_checkpoint_dir

SAME_TRIP = ("VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID")
MOST_CHANGES = 3


def _candidates(stored: DataFrame, new: DataFrame, most_changes: int) -> DataFrame:
    """Pairs of a stored and a new record of one trip: ``changed_columns``, ``old`` and ``new``.

    The columns that may change are cut into one group more than may differ,
    so a pair is equal in at least one whole group.  Records are joined on
    that, and records of one pickup that differ in all groups never meet.
    """
    others = [c for c in stored.columns if c not in SAME_TRIP]
    groups = [others[i :: most_changes + 1] for i in range(most_changes + 1)]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.xxhash64(F.lit(i), *SAME_TRIP, *group) for i, group in enumerate(groups)))
        return df.select(F.struct(*stored.columns).alias(name), F.explode(keys).alias("key"))

    def same(column: str) -> Column:
        return F.col("old")[column].eqNullSafe(F.col("new")[column])

    changed = reduce(lambda a, b: a + b, [(~same(c)).cast("int") for c in others])
    return (
        keyed(stored, "old")
        .join(keyed(new, "new"), "key")
        .where(reduce(lambda a, b: a & b, map(same, SAME_TRIP)))
        .select(changed.alias("changed_columns"), "old", "new")
        .where(F.col("changed_columns") <= most_changes)
    )


def corrected_trips(stored: DataFrame, delivery: DataFrame, most_changes: int = MOST_CHANGES) -> DataFrame:
    """Records of a delivery that are changed versions of stored trips.

    Every record is in at most one pair.  Pairs with the fewest changes come
    first, then those with the smaller stored and the smaller new record, by
    their columns in order and nulls first.  A pair that comes first for both
    of its records can't be displaced, so all such pairs are taken at once;
    this repeats among the records still free.  Returns the new record,
    ``changed_columns``, ``old_fare_amount`` and ``old_total_amount``.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    new = new_delivery_rows(delivery, stored).checkpoint()
    pickups = new.select(F.xxhash64(*SAME_TRIP).alias("pickup")).distinct()
    of_new = stored.withColumn("pickup", F.xxhash64(*SAME_TRIP)).join(pickups, "pickup", "left_semi")
    free = _candidates(of_new.drop("pickup").distinct(), new, most_changes).checkpoint()

    def first_for(side: str) -> DataFrame:
        return free.groupBy(side).agg(F.min(F.struct("changed_columns", "old", "new")).alias("pair")).select("pair.*")

    taken = [free.limit(0)]
    while not free.isEmpty():
        taken.append(first_for("old").intersect(first_for("new")).checkpoint())
        for side in ("old", "new"):
            free = free.join(taken[-1].select(side), side, "left_anti")
        free = free.select("changed_columns", "old", "new").checkpoint()
    return reduce(DataFrame.unionByName, taken).select(
        "new.*",
        "changed_columns",
        F.col("old.fare_amount").alias("old_fare_amount"),
        F.col("old.total_amount").alias("old_total_amount"),
    )
