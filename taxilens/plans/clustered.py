"""Trips laid out so that readers of one zone or one week skip most files.

Trips are cut into slabs of time with equally many trips, and each slab by
zone.  A file then spans one slab and few zones, and the smallest and largest
values that Parquet keeps of each file tell a reader whether it needs it.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.sinks.releases import Release, ReleaseStore

TABLE = "trips"
FILES = 64
_PICKUP, _ZONE = "tpep_pickup_datetime", "PULocationID"


def write_clustered(store: ReleaseStore, trips: DataFrame, files: int = FILES) -> Release:
    """Publish ``trips`` as ``files`` files of similar size, unless the store holds them.

    A zone with more trips than a file holds is cut further by time, and equal
    trips by their place in the input, so no trip is too frequent for a file.
    """
    release = store.current()
    if TABLE in release.folders:
        return release
    slabs = isqrt(files)
    ends = trips.agg(F.percentile_approx(_PICKUP, [i / slabs for i in range(1, slabs)], 1_000)).first()[0] or []
    slab = sum(((F.col(_PICKUP) > F.lit(end)).cast("int") for end in ends), F.lit(0))
    placed = (
        trips.withColumns({"_slab": slab, "_place": F.monotonically_increasing_id()})
        .repartitionByRange(files, "_slab", _ZONE, _PICKUP, "_place")
        .sortWithinPartitions(_ZONE, _PICKUP)
        .drop("_slab", "_place")
    )
    return store.commit(release, {TABLE: {"all": [store.write(placed, release, "all", TABLE)]}})


def files_read(trips: DataFrame) -> DataFrame:
    """How many files of a written table readers of each zone and each week need.

    A file is skipped if its smallest and largest value rule it out.  Returns
    ``filter`` (``zone`` or ``week``), ``location_id``, ``week_start`` (a
    Monday), ``trips``, ``files_read`` and ``files``.
    """
    week = F.to_date(F.date_trunc("week", _PICKUP))
    # One row per file, week and zone serves all that follows.
    counts = (
        trips.groupBy(F.col("_metadata.file_path").alias("file"), week.alias("week_start"), F.col(_ZONE).alias("location_id"))
        .agg(F.count("*").alias("trips"))
        .checkpoint()
    )
    spans = counts.groupBy("file").agg(
        F.min("location_id").alias("first_zone"),
        F.max("location_id").alias("last_zone"),
        F.max(F.col("location_id").isNull()).alias("has_null"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )
    files = spans.agg(F.collect_list(F.struct("*")).alias("spans"))

    def readers(kind: str, column: str, needed) -> DataFrame:
        wanted = counts.groupBy(column).agg(F.sum("trips").alias("trips"))
        return wanted.join(F.broadcast(files)).select(
            F.lit(kind).alias("filter"),
            (F.col(column) if column == "location_id" else F.lit(None).cast("long")).alias("location_id"),
            (F.col(column) if column == "week_start" else F.lit(None).cast("date")).alias("week_start"),
            "trips",
            F.size(F.filter("spans", needed)).cast("long").alias("files_read"),
            F.size("spans").cast("long").alias("files"),
        )

    def holds_zone(file):
        zone = F.col("location_id")
        return F.when(zone.isNull(), file["has_null"]).otherwise(zone.between(file["first_zone"], file["last_zone"]))

    def holds_week(file):
        return F.col("week_start").between(file["first_week"], file["last_week"])

    return readers("zone", "location_id", holds_zone).unionByName(readers("week", "week_start", holds_week))
