"""Statistics per pickup date and zone, from which any range of dates is answered.

A day of a zone is one row: counts and sums, a sketch of its dropoff zones and
a sketch of its fares.  Such rows merge, so a range of dates needs no trips,
and trips that arrive late are merged into the days they belong to.  Every load
writes only the days it has trips for; readers take each day from the newest
load that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.sinks.releases import Release, ReleaseStore

TABLE = "daily_zone_statistics"
ZONE = "tpep_pickup_zone"
# Base 2 logarithm of the slots of a distinct count: 0.8 % standard error.
DISTINCT_SLOTS = 14
# Size of a quantile sketch: ranks are within half a percent.
QUANTILE_SIZE = 600


def daily_statistics(trips: DataFrame) -> DataFrame:
    """One row per pickup date and zone of enriched trips."""
    return trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), ZONE).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.hll_sketch_agg("DOLocationID", DISTINCT_SLOTS).alias("dropoffs"),
        F.kll_sketch_agg_double("fare_amount", QUANTILE_SIZE).alias("fares"),
    )


def merge_statistics(statistics: DataFrame, *keys: str) -> DataFrame:
    """Statistics of all rows with equal ``keys`` as one row."""
    return statistics.groupBy(*keys).agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.hll_union_agg("dropoffs").alias("dropoffs"),
        F.kll_merge_agg_double("fares", QUANTILE_SIZE).alias("fares"),
    )


def read_statistics(store: ReleaseStore, release: Release) -> DataFrame:
    """The newest statistics of every day."""
    written = store.read(release, TABLE)
    newest = written.groupBy("pickup_date").agg(F.max("release").alias("release"))
    return written.join(newest, ["pickup_date", "release"], "left_semi").drop("release")


def add_trips(store: ReleaseStore, trips: DataFrame, load: str) -> Release:
    """Bring the days of ``trips`` up to date and publish them; a load counts once.

    Returns the release that the load led to, also if it was published before.
    """
    release = store.current()
    loads = release.folders.get(TABLE, {})
    if load in loads:
        upto = list(loads)[: list(loads).index(load) + 1]
        return Release(len(upto), {TABLE: {name: loads[name] for name in upto}})
    days = daily_statistics(trips)
    if loads:
        stored = read_statistics(store, release).join(days.select("pickup_date").distinct(), "pickup_date", "left_semi")
        days = merge_statistics(stored.unionByName(days), "pickup_date", ZONE)
    folder = store.write(days.withColumn("release", F.lit(release.number + 1)), release, load, TABLE)
    return store.commit(release, {TABLE: {**loads, load: [folder]}})


def range_statistics(statistics: DataFrame, ranges: DataFrame) -> DataFrame:
    """Statistics per zone for each of a few ranges of dates, both ends included.

    ``ranges`` has ``range_start`` and ``range_end``.
    """
    within = F.col("pickup_date").between(F.col("range_start"), F.col("range_end"))
    days = statistics.join(F.broadcast(ranges), within)
    return merge_statistics(days, "range_start", "range_end", ZONE).select(
        "range_start",
        "range_end",
        ZONE,
        "trips",
        "revenue",
        F.hll_sketch_estimate("dropoffs").alias("distinct_dropoffs"),
        F.kll_sketch_get_quantile_double("fares", F.lit(0.5)).alias("median_fare"),
    )
