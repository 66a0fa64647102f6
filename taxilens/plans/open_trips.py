"""Trips for public release, published only within groups of trips that are alike.

Trips are counted once per pickup hour and pair of zones.  Each further level
of detail sums up the groups that were too small for the one before, so trips
themselves are shuffled once, to leave out repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.session import ensure_checkpoint_dir

SMALLEST_GROUP = 10
_SUMS = ("trips", "total", "totals")
_PLACES = {
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "pickup_borough": "string",
    "dropoff_borough": "string",
}


def _summed(groups: DataFrame, *keys: str | Column) -> DataFrame:
    return groups.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in _SUMS))


def _with_borough(groups: DataFrame, boroughs: DataFrame, end: str) -> DataFrame:
    named = boroughs.withColumnRenamed("Borough", f"{end}_borough")
    return groups.join(named, F.col(f"{end}_location_id") == F.col("zone_id"), "left").drop("zone_id")


def publish_open_trips(trips: DataFrame, zones: DataFrame, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """Groups of at least ``smallest_group`` trips, each at the first level that gives one.

    Level 1 groups trips by pickup hour and both zones, level 2 by date and
    both zones, level 3 by date and both boroughs.  One row of level 4 counts
    the trips withheld.  Equal rows of ``trips`` are one trip, nulls agree with
    nulls, and a zone that the lookup repeats counts by its first borough.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    hour = F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz")
    date = F.to_date("pickup_from").cast("timestamp_ntz")
    ids = ("pickup_location_id", "dropoff_location_id")
    boroughs = (
        zones.select(F.col("LocationID").try_cast("bigint").alias("zone_id"), "Borough").groupBy("zone_id").agg(F.min("Borough").alias("Borough"))
    )
    left = (
        trips.distinct()
        .groupBy(hour.alias("pickup_from"), F.col("PULocationID").alias(ids[0]), F.col("DOLocationID").alias(ids[1]))
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total"), F.count("total_amount").alias("totals"))
        .checkpoint()
    )

    def published(level: int, groups: DataFrame) -> DataFrame:
        places = [F.col(c) if c in groups.columns else F.lit(None).cast(kind).alias(c) for c, kind in _PLACES.items()]
        average = F.when(F.col("totals") > 0, F.col("total") / F.col("totals")).alias("avg_total_amount")
        return groups.select(F.lit(level).alias("level"), "pickup_from", *places, "trips", average)

    found = []
    for level in (1, 2, 3):
        if level == 2:
            left = _summed(left, date.alias("pickup_from"), *ids)
        if level == 3:
            left = _with_borough(_with_borough(left, boroughs, "pickup"), boroughs, "dropoff")
            left = _summed(left, "pickup_from", "pickup_borough", "dropoff_borough")
        found.append(published(level, left.where(F.col("trips") >= smallest_group)))
        left = left.where(F.col("trips") < smallest_group)
    withheld = left.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips")).select(
        F.lit(None).cast("timestamp_ntz").alias("pickup_from"), "trips", F.lit(None).cast("double").alias("total"), F.lit(0).alias("totals")
    )
    return reduce(DataFrame.unionByName, [*found, published(4, withheld)])
