"""End-to-end publishing jobs.

Each job needs two reports at different grains (per zone, and per weekday or
per zone and weekday).  Both are re-aggregations of one small aggregate per
(zone, weekday), so the data is scanned and shuffled once for both reports
and only that aggregate, one row per zone and weekday, is kept in memory
between the two writes.

``publish_trip_tables`` writes the table-profile trips first and builds the
aggregate from the written table (a narrow, column-pruned read) instead of
recomputing the merge, filter and joins from the raw feeds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens import config
from taxilens.config import FILE_PROFILE, TABLE_PROFILE, Profile
from taxilens.plans.datasets import enriched_trips
from taxilens.sinks.files import write_dated_snapshot
from taxilens.sinks.tables import create_namespace, overwrite_table
from taxilens.sources.feeds import read_feed
from taxilens.sources.lookup import read_zone_lookup

TRIP_TABLE = "raw_trips"
ZONE_TABLE = "zone_summary"
WEEKDAY_TABLE = "zone_days_summary"


def read_feeds(spark: SparkSession, feed_roots: dict[str, str]) -> dict[str, DataFrame]:
    """Read each fleet's feed tree (every depth), keyed by fleet label."""
    return {label: read_feed(spark, root) for label, root in feed_roots.items()}


def publish_trip_tables(
    spark: SparkSession,
    feed_roots: dict[str, str],
    zones_path: str,
    namespace: str,
    location: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Publish trips, the zone report and the weekday report as named tables.

    The lookup is read with every column as text when it is a CSV; the join
    casts its key.  Each table is replaced on every run.  Returns one row per
    table with the row count read back by its qualified name.
    """
    create_namespace(spark, namespace, location)
    zones = read_zone_lookup(spark, zones_path, infer_types=False)
    trips = enriched_trips(read_feeds(spark, feed_roots), zones, TABLE_PROFILE)
    names = {t: f"{namespace}.{t}" for t in (TRIP_TABLE, ZONE_TABLE, WEEKDAY_TABLE)}

    overwrite_table(trips, names[TRIP_TABLE], f"{location}/{TRIP_TABLE}", fmt)
    partials = zone_weekday_partials(spark.table(names[TRIP_TABLE]), TABLE_PROFILE).persist()
    try:
        zone_report = zone_report_from_partials(partials, TABLE_PROFILE, with_revenue=True)
        overwrite_table(zone_report, names[ZONE_TABLE], f"{location}/{ZONE_TABLE}", fmt)
        overwrite_table(weekday_summary_from_partials(partials), names[WEEKDAY_TABLE], f"{location}/{WEEKDAY_TABLE}", fmt)
    finally:
        partials.unpersist()
    return table_row_counts(spark, list(names.values()))


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """``(table_name, row_count)`` per table, read back through the catalog."""
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.split(".")[-1]).alias("table_name"), "row_count"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def zone_weekday_partials(
    enriched: DataFrame, profile: Profile = FILE_PROFILE, threshold: float = config.HIGH_FARE_THRESHOLD
) -> DataFrame:
    """Sums, counts and extremes per (pickup zone, weekday): the base of the zone and weekday reports.

    Every measure of those reports is a count, a sum, a minimum or a maximum,
    or a ratio of them, so each report is a small re-aggregation of this one.
    """
    over = F.lit(threshold)
    return enriched.groupBy(F.col(profile.pickup_zone).alias("zone"), F.col("pickup_day_of_week").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("taxi_type") == config.YELLOW).alias("n_yellow"),
        F.count_if(F.col("taxi_type") == config.GREEN).alias("n_green"),
        F.count_if(F.coalesce(F.col("fare_amount") > over, F.lit(False))).alias("n_high_fare"),
        F.count_if(F.coalesce(F.col("total_amount") > over, F.lit(False))).alias("n_high_total"),
        F.sum("trip_distance").alias("sum_distance"),
        F.count("trip_distance").alias("n_distance"),
        F.sum("total_amount").alias("sum_total"),
        F.count("total_amount").alias("n_total"),
        F.sum("tip_amount").alias("sum_tip"),
        F.count("tip_amount").alias("n_tip"),
        F.sum(profile.duration).alias("sum_duration"),
        F.count(profile.duration).alias("n_duration"),
        F.max("trip_distance").alias("max_distance"),
        F.min("tip_amount").alias("min_tip"),
    )


def zone_report_from_partials(partials: DataFrame, profile: Profile, with_revenue: bool) -> DataFrame:
    """The pickup zone report (with or without revenue), re-aggregated from the partials."""
    s = F.sum
    measures = [
        s("n").alias("total_trips"),
        F.try_divide(s("sum_distance"), s("n_distance")).alias("avg_trip_distance"),
        F.try_divide(s("sum_total"), s("n_total")).alias("avg_total_amount"),
        F.try_divide(s("sum_tip"), s("n_tip")).alias("avg_tip_amount"),
        F.max("max_distance").alias("max_trip_distance"),
        F.min("min_tip").alias("min_tip_amount"),
    ]
    if with_revenue:
        measures.append(s("sum_total").alias("total_trip_amount"))
    measures += [(s("n_yellow") / s("n")).alias("yellow_share"), (s("n_green") / s("n")).alias("green_share")]
    return partials.groupBy(F.col("zone").alias(profile.pickup_zone)).agg(*measures)


def zone_statistics_from_partials(partials: DataFrame) -> DataFrame:
    """The file-profile zone report, re-aggregated from the per-weekday partials."""
    return zone_report_from_partials(partials, FILE_PROFILE, with_revenue=False)


def weekday_summary_from_partials(partials: DataFrame) -> DataFrame:
    """The weekday report (fare above the threshold), re-aggregated from the partials."""
    return partials.groupBy(F.col("day").alias("pickup_day_of_week")).agg(
        F.sum("n").alias("total_trips_per_day"),
        F.try_divide(F.sum("sum_duration"), F.sum("n_duration")).alias("avg_duration_per_zone"),
        (F.sum("n_high_fare") / F.sum("n")).alias("high_fare_share"),
    )


def zone_weekday_stats_from_partials(partials: DataFrame) -> DataFrame:
    """The zone-weekday report (total above the threshold), read straight off the partials."""
    return partials.select(
        F.col("zone").alias("pickup_zone"),
        F.col("day").alias("pickup_day_of_week"),
        F.col("n").alias("total_trips"),
        (F.col("n_high_total") / F.col("n")).alias("high_fare_share"),
    )


def publish_dated_reports(
    spark: SparkSession,
    feed_roots: dict[str, str],
    zones_path: str,
    out_root: str,
    run_date: dt.date | None = None,
    zone_report: str = "zone_statistic",
    weekday_report: str = "zone_days_statstic",
) -> DataFrame:
    """Write the zone and zone-weekday reports as dated one-file snapshots.

    The run date is taken once, so a run across midnight keeps both reports
    together.  Rerunning on the same date replaces that date's folders only.
    Returns ``(report, run_date, row_count)`` read back from the written files.
    """
    run_date = run_date or dt.date.today()
    zones = read_zone_lookup(spark, zones_path, infer_types=True)
    trips = enriched_trips(read_feeds(spark, feed_roots), zones, FILE_PROFILE)
    partials = zone_weekday_partials(trips, FILE_PROFILE).persist()
    try:
        paths = {
            zone_report: write_dated_snapshot(zone_statistics_from_partials(partials), out_root, zone_report, run_date),
            weekday_report: write_dated_snapshot(
                zone_weekday_stats_from_partials(partials), out_root, weekday_report, run_date
            ),
        }
    finally:
        partials.unpersist()
    counts = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(report).alias("report"), F.lit(run_date).alias("run_date"), "row_count")
        for report, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)
