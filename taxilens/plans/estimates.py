"""Approximate aggregates and sampling.

These trade exactness for bounded memory per group: HyperLogLog++ sketches
for distinct counts, Greenwald-Khanna summaries for quantiles, and Bernoulli
sampling.  Quantile accuracy is 1000 (rank error 0.1 %), ten times finer than
the one percent the reports promise; every task ships one summary per group,
so a finer setting would grow the shuffle with no benefit.  All are partial aggregates, merged after one shuffle, so a group
holding a third of all trips costs one small sketch per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.config import TABLE_PROFILE, Profile
from taxilens.plans.datasets import enriched_trips


def approx_distinct_dropoffs(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup zone: estimated distinct dropoff ids (HyperLogLog++)."""
    return enriched.groupBy("tpep_pickup_zone").agg(
        F.approx_count_distinct("DOLocationID", rsd).alias("approx_distinct_dropoff_ids")
    )


def approx_fare_quantiles(enriched: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per pickup zone: approximate median and 90th percentile of fare."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return enriched.groupBy("tpep_pickup_zone").agg(q.alias("_q")).select(
        "tpep_pickup_zone",
        F.col("_q")[0].alias("approx_median_fare"),
        F.col("_q")[1].alias("approx_p90_fare"),
    )


def approx_duration_percentiles_by_hour(enriched: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per pickup hour: trips and approximate median and 95th percentile duration."""
    q = F.percentile_approx("duration_min", [0.5, 0.95], accuracy)
    return enriched.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "pickup_hour",
        "trips",
        F.col("_q")[0].alias("approx_median_min"),
        F.col("_q")[1].alias("approx_p95_min"),
    )


def top_pickup_ids(unified: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent pickup ids with their counts.

    Zone ids form a small, bounded domain, so the counts themselves are
    exact: a partial aggregation leaves one row per id and partition, and
    the final top-n merges per-partition top-n lists.  The counts are within
    any error bound a sketch would give, at lower cost.
    """
    counts = (
        unified.where(F.col("PULocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("approx_trips"))
    )
    return counts.orderBy(F.desc("approx_trips"), F.asc("location_id")).limit(n)


def sample_trips(
    feeds: dict[str, DataFrame], zones: DataFrame, fraction: float = 0.01, seed: int = 42, profile: Profile = TABLE_PROFILE
) -> DataFrame:
    """Enriched trips, each kept independently with probability ``fraction``.

    ``feeds`` and ``zones`` must come straight from files.  Whether a row is
    kept follows from the seed, the place of its trip in the files and the
    lookup rows that it matched, so the sample is the same on every cluster,
    however Spark divides the files.
    """
    place = F.xxhash64("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    placed = {label: feed.withColumn("_place", place) for label, feed in feeds.items()}
    trips = enriched_trips(placed, zones.withColumn("Zone", F.struct("Zone", place.alias("place"))), profile)
    names = (profile.pickup_zone, profile.dropoff_zone)
    draw = F.xxhash64(F.lit(seed), "taxi_type", "_place", *(F.col(name)["place"] for name in names))
    kept = F.shiftrightunsigned(draw, 11) < F.lit(int(fraction * (1 << 53)))
    return trips.where(kept).withColumns({name: F.col(name)["Zone"] for name in names}).drop("_place")


def zone_counts_from_sample(sample: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Per pickup zone: trips estimated from a sample of :func:`sample_trips`, scaled by 1/fraction."""
    return sample.groupBy("tpep_pickup_zone").agg((F.count(F.lit(1)) / F.lit(fraction)).alias("estimated_trips"))


__all__ = [
    "approx_distinct_dropoffs",
    "approx_duration_percentiles_by_hour",
    "approx_fare_quantiles",
    "sample_trips",
    "top_pickup_ids",
    "zone_counts_from_sample",
]
