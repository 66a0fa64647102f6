"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a delivery folder holding ``yellow_trips.parquet``,
``green_trips.parquet``, ``yellow_late.parquet`` and ``taxi_zones.parquet``
(each a file or a folder tree).  Every job reads those tables in full and
returns a lazy DataFrame; jobs that publish data write it under the session's
shared folder (see :mod:`taxilens.session`) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.config import FILE_PROFILE, GREEN, TABLE_PROFILE, YELLOW
from taxilens.operators import graph
from taxilens.operators.prepare import union_feeds, valid_trips
from taxilens.plans import (
    analytics,
    checks,
    clustered,
    estimates,
    incremental,
    models,
    open_trips,
    pipelines,
    range_statistics,
    reports,
    timelines,
)
from taxilens.plans.datasets import enriched_trips
from taxilens.session import ensure_checkpoint_dir, job_dir
from taxilens.sinks.releases import ReleaseStore
from taxilens.streaming import pipelines as streaming
from taxilens.sources import tables as sources_tables
from taxilens.sinks.files import path_exists
from taxilens.sources.feeds import FEED_SCHEMA, GREEN_FEED_SCHEMA, TripData


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripData(spark, data_dir)
    return enriched_trips(data.feeds(), data.zones, TABLE_PROFILE)


def _file(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TripData(spark, data_dir)
    return enriched_trips(data.feeds(), data.zones, FILE_PROFILE)


# Datasets -------------------------------------------------------------------


def unify_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fleet feeds tagged with ``taxi_type`` and merged by column name."""
    return union_feeds(TripData(spark, data_dir).feeds())


def enriched_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with duration, hour, short weekday and ``tpep_`` zone names."""
    return _table(spark, data_dir)


def enriched_trips_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with both duration columns, full weekday and plain zone names."""
    return _file(spark, data_dir)


# Reports on the enriched trips ---------------------------------------------


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: volume, means, extremes, revenue and fleet shares."""
    return reports.zone_summary(_table(spark, data_dir))


def zone_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file profile's zone report, without revenue."""
    return reports.zone_statistics(_file(spark, data_dir))


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per short weekday: trips, mean duration, share of fares above $30."""
    return reports.weekday_summary(_table(spark, data_dir))


def zone_weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and full weekday: trips, share of totals above $30."""
    return reports.zone_weekday_stats(_file(spark, data_dir))


def dropoff_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dropoff zone: volume, means, revenue and fleet shares."""
    return reports.dropoff_zone_summary(_table(spark, data_dir))


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month and zone: trips, revenue and tips."""
    return reports.monthly_zone_revenue(_table(spark, data_dir))


def payment_mix_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: card, cash and other payment shares."""
    return reports.payment_mix_by_zone(_table(spark, data_dir))


def surcharge_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month and fleet: totals of each fee and surcharge."""
    return reports.surcharge_totals_by_month(_table(spark, data_dir))


def zone_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: trips on each weekday as columns."""
    return reports.zone_weekday_pivot(_table(spark, data_dir))


def distinct_dropoffs_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: exact distinct dropoff ids and names."""
    return reports.distinct_dropoffs_per_zone(_table(spark, data_dir))


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: trips in one-mile distance buckets."""
    return reports.trip_distance_histogram(_table(spark, data_dir))


def running_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and day: revenue and running total."""
    return reports.running_daily_revenue(_table(spark, data_dir))


def week_over_week_zone_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and week: trips and change against the week before."""
    return reports.week_over_week_zone_change(_table(spark, data_dir))


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: the hour with most pickups."""
    return reports.busiest_hour_per_zone(_table(spark, data_dir))


def zone_share_of_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: share, volume rank and cumulative share of trips."""
    return reports.zone_share_of_trips(_table(spark, data_dir))


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and vendor: trips, mean fare and data-quality shares."""
    return reports.vendor_summary(_table(spark, data_dir))


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and passenger count: trips, share and mean total."""
    return reports.passenger_count_distribution(_table(spark, data_dir))


def speed_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips averaging more than 80 mph."""
    return reports.speed_outlier_trips(_table(spark, data_dir))


def median_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: exact median and 90th percentile fare."""
    return reports.median_fare_by_zone(_table(spark, data_dir))


def high_fare_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: agreement of the fare and total high-fare rules."""
    return reports.high_fare_rule_comparison(_table(spark, data_dir))


def top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest named zone pairs, ties kept."""
    return reports.top_zone_pairs(_table(spark, data_dir))


def top_zones_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten named pickup zones with most revenue, ties kept."""
    return reports.top_zones_by_revenue(_table(spark, data_dir))


def top_zones_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday: the five busiest named pickup zones, ties kept."""
    return reports.top_zones_per_weekday(_table(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport trips by direction and fleet."""
    data = TripData(spark, data_dir)
    return reports.airport_trip_summary(valid_trips(data.feeds()), data.zones)


def rolling_7day_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and day: trips and trailing seven-day trips."""
    return reports.rolling_7day_zone_trips(_table(spark, data_dir))


def fleet_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week: trips per fleet and the green share."""
    return reports.fleet_share_by_week(_table(spark, data_dir))


def tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and payment type: tipped share and mean tip fraction."""
    return reports.tip_rate_by_payment_type(_table(spark, data_dir))


def fare_per_mile_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: mean fare per mile and per minute."""
    return reports.fare_per_mile_by_zone(_table(spark, data_dir))


def zone_weekday_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per zone and weekday, per zone and overall."""
    return reports.zone_weekday_rollup(_table(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix by zone name."""
    return reports.zone_pair_flows(_table(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday and hour: trips, mean duration and mean fare."""
    return reports.hourly_demand(_table(spark, data_dir))


def daily_fleet_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date and fleet: trips, revenue, tips and mean distance."""
    return reports.daily_fleet_volume(_table(spark, data_dir))


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup borough: trips, revenue, mean distance and yellow share."""
    data = TripData(spark, data_dir)
    return reports.borough_summary(valid_trips(data.feeds()), data.zones)


# Checks on raw feeds and the lookup ----------------------------------------


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid-trip and quarantine tables; return the quarantined rows."""
    root = job_dir(spark, "quarantine", data_dir)
    _, rejected = checks.write_quarantine(spark, union_feeds(TripData(spark, data_dir).feeds()), root)
    return rejected


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: counts of raw rows failing each check."""
    data = TripData(spark, data_dir)
    return checks.trip_quality_report(union_feeds(data.feeds()), data.zones)


def feed_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column comparison of the two feed schemas."""
    data = TripData(spark, data_dir)
    return checks.feed_schema_check(spark, data.yellow, data.green)


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows of each feed table with their copy counts."""
    data = TripData(spark, data_dir)
    return checks.duplicate_trip_report(
        {"yellow_trips": data.yellow, "green_trips": data.green, "yellow_late": data.yellow_late}
    )


def zone_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems found in the zone lookup, one row per id and issue."""
    return checks.zone_lookup_check(TripData(spark, data_dir).zones)


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip zone ids without a lookup row, with trip counts."""
    data = TripData(spark, data_dir)
    return checks.unmatched_location_ids(union_feeds(data.feeds()), data.zones)


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pickups outside the reporting period, by source and date."""
    data = TripData(spark, data_dir)
    return checks.out_of_period_trips(
        {"yellow_trips": data.yellow, "green_trips": data.green, "yellow_late": data.yellow_late}
    )


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose total is off the sum of its parts by more than a cent."""
    return checks.amount_reconciliation(union_feeds(TripData(spark, data_dir).feeds()))


def enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: raw rows, valid trips, enriched rows and rows without zone names."""
    data = TripData(spark, data_dir)
    return checks.enrichment_audit(union_feeds(data.feeds()), data.zones)


def near_duplicate_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup ids whose names differ only by case or white space."""
    return checks.near_duplicate_zone_names(TripData(spark, data_dir).zones)


# Publishing and incremental jobs -------------------------------------------
#
# These write under the session's shared folder, in a folder fixed by the job
# and the input folder, so running a job twice on the same inputs exercises
# its rerun behaviour instead of starting from scratch.


def _feed_roots(data: TripData) -> dict[str, str]:
    return {YELLOW: data.path("yellow_trips"), GREEN: data.path("green_trips")}


def _publish_location(spark: SparkSession, data_dir: str) -> str:
    inputs = TripData(spark, data_dir).identity("yellow_trips", "green_trips", "taxi_zones")
    return job_dir(spark, "publish_trip_tables", data_dir, inputs)


def publish_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips and both table-profile reports as tables; return their row counts."""
    data = TripData(spark, data_dir)
    location = _publish_location(spark, data_dir)
    return pipelines.publish_trip_tables(
        spark, _feed_roots(data), data.path("taxi_zones"), "taxi_trips", location
    )


def publish_dated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write today's zone and zone-weekday snapshots; return their row counts."""
    data = TripData(spark, data_dir)
    out_root = job_dir(spark, "publish_dated_reports", data_dir)
    return pipelines.publish_dated_reports(spark, _feed_roots(data), data.path("taxi_zones"), out_root)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten rows of the published trip table, in no particular order.

    Reads the table that :func:`publish_trip_tables` wrote, and publishes it
    first if there is none yet or its inputs have changed since.
    """
    location = _publish_location(spark, data_dir)
    if not path_exists(spark, f"{location}/{pipelines.TRIP_TABLE}/_SUCCESS"):
        publish_trip_tables(spark, data_dir)
    return sources_tables.preview_rows(spark.read.parquet(f"{location}/{pipelines.TRIP_TABLE}"), 10)


def merge_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored yellow feed after merging its late delivery.

    The store belongs to one state of the yellow feed; a delivery is known by
    its files, so another one is added to those merged before.
    """
    data = TripData(spark, data_dir)
    root = job_dir(spark, "stored_yellow", data_dir, data.identity("yellow_trips"))
    delivery_id = f"late-{data.identity('yellow_late')}"
    return incremental.merge_late_delivery(spark, root, data.yellow_late, delivery_id, initial=data.yellow)


def incremental_enriched_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published trip table after appending the late delivery's new trips."""
    data = TripData(spark, data_dir)
    inputs = data.identity("yellow_trips", "green_trips", "taxi_zones")
    table_root = job_dir(spark, "trip_table_incremental", data_dir, inputs)
    yellow_root = job_dir(spark, "stored_yellow_incremental", data_dir, inputs)
    incremental.publish_trips_load(spark, table_root, data.feeds(), data.zones)
    if not incremental.has_load(spark, yellow_root, "initial"):
        incremental.write_load(data.yellow, yellow_root, "initial")
    return incremental.incremental_enriched_append(
        spark, table_root, yellow_root, data.yellow_late, f"late-{data.identity('yellow_late')}", data.zones
    )


def monthly_partitioned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup month of the month-partitioned trip dataset."""
    root = job_dir(spark, "monthly_trips", data_dir)
    return incremental.monthly_partitioned_trips(spark, _table(spark, data_dir), root)


def zone_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension after upserting the lookup delivery."""
    root = job_dir(spark, "zone_dimension", data_dir)
    return incremental.zone_dimension_upsert(spark, root, TripData(spark, data_dir).zones)


def restated_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone trips and revenue before and after merging the late delivery."""
    data = TripData(spark, data_dir)
    new_yellow = incremental.new_delivery_rows(data.yellow_late, data.yellow)
    return incremental.restated_zone_summary(data.feeds(), data.zones, new_yellow)


# What happens at the same time ----------------------------------------------


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and date, the most trips under way at one moment."""
    return timelines.trips_in_progress(valid_trips(TripData(spark, data_dir).feeds()))


def shared_ride_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every trip, how many others could have shared its vehicle."""
    return timelines.shared_ride_candidates(valid_trips(TripData(spark, data_dir).feeds()))


def zone_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, the periods without a long pause between pickups."""
    return timelines.zone_busy_periods(valid_trips(TripData(spark, data_dir).feeds()))


# Trip graph -----------------------------------------------------------------


def _trip_graph(spark: SparkSession, data_dir: str):
    pairs = graph.trip_pairs(valid_trips(TripData(spark, data_dir).feeds()))
    return graph.trip_nodes(pairs), graph.trip_edges(pairs)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zone ids in the trip graph, edges weighted by trips."""
    nodes, edges = _trip_graph(spark, data_dir)
    ranks = graph.pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("location_id"), "rank")


def zone_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected trip graph, labelled by smallest id."""
    nodes, edges = _trip_graph(spark, data_dir)
    labels = graph.connected_components(nodes, edges)
    return labels.select(F.col("node").alias("location_id"), F.col("label").alias("component_id"))


def zone_hop_distance(spark: SparkSession, data_dir: str, source: int = 140) -> DataFrame:
    """Fewest trip hops from zone ``source`` to every reachable zone id."""
    nodes, edges = _trip_graph(spark, data_dir)
    hops = graph.hop_distances(nodes, edges, source)
    return hops.select(F.col("node").alias("location_id"), F.col("hops").cast("int").alias("hops"))


# Estimates and samples ------------------------------------------------------


def approx_distinct_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: estimated distinct dropoff ids."""
    return estimates.approx_distinct_dropoffs(_table(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: approximate median and 90th percentile fare."""
    return estimates.approx_fare_quantiles(_table(spark, data_dir))


def approx_duration_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour: approximate median and 95th percentile duration."""
    return estimates.approx_duration_percentiles_by_hour(_table(spark, data_dir))


def approx_top_pickup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent pickup ids of the raw merged feeds."""
    return estimates.top_pickup_ids(union_feeds(TripData(spark, data_dir).feeds()))


def sample_trips_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one percent Bernoulli sample of the enriched trips."""
    data = TripData(spark, data_dir)
    return estimates.sample_trips(data.feeds(), data.zones)


def approx_zone_counts_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: trips estimated from a one percent sample."""
    return estimates.zone_counts_from_sample(sample_trips_by_fleet(spark, data_dir))


# Learned estimates ----------------------------------------------------------


def tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tips of card-paid trips in the held-out month."""
    return models.tip_prediction(_table(spark, data_dir))


def fare_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated fares of trips in the held-out month."""
    return models.fare_estimation(_table(spark, data_dir))


def trip_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted durations of trips in the held-out month."""
    return models.trip_duration_prediction(_table(spark, data_dir))


def zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones grouped by demand profile and fare level (k-means, k=6)."""
    return analytics.zone_clusters(_table(spark, data_dir))


def _trips_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-profile trips without the copies that repeated lookup rows make."""
    data = TripData(spark, data_dir)
    return enriched_trips(data.feeds(), data.zones.dropDuplicates(["LocationID"]), TABLE_PROFILE)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone forecast for the week after the reporting period."""
    return analytics.zone_demand_forecast(_trips_once(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid trip scored against the typical trip of its route."""
    return analytics.trip_anomaly_scores(_trips_once(spark, data_dir))


# Streaming jobs -------------------------------------------------------------
#
# Each feed is the stream of the files of its table.  Checkpoints and outputs sit in the job's
# shared folder, so a second run resumes from the checkpoint and adds nothing.


_FLEETS = {YELLOW: "yellow_trips", GREEN: "green_trips"}


def _streams(spark: SparkSession, data_dir: str, names: dict[str, str]) -> dict[str, DataFrame]:
    """Each feed as a stream: its one file, or all files that arrive below its folder."""
    data = TripData(spark, data_dir)
    schemas = {"green_trips": GREEN_FEED_SCHEMA}
    return {
        label: streaming.feed_stream(spark, data.path(table), schema=schemas.get(table, FEED_SCHEMA))
        for label, table in names.items()
    }


def stream_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips enriched as they arrive and appended to the trip table."""
    root = job_dir(spark, "stream_enrich_trips", data_dir)
    return streaming.stream_enrich_trips(
        spark, _streams(spark, data_dir, _FLEETS), TripData(spark, data_dir).zones, f"{root}/out", f"{root}/checkpoint"
    )


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips and revenue per pickup zone and fleet."""
    root = job_dir(spark, "stream_zone_counts", data_dir)
    return streaming.stream_zone_counts(
        spark, _streams(spark, data_dir, _FLEETS), TripData(spark, data_dir).zones, f"{root}/out", f"{root}/checkpoint"
    )


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow feed and its late delivery with every record seen before dropped."""
    root = job_dir(spark, "stream_dedup_trips", data_dir)
    feeds = _streams(spark, data_dir, {"trips": "yellow_trips", "late": "yellow_late"})
    return streaming.stream_dedup_trips(spark, list(feeds.values()), f"{root}/out", f"{root}/checkpoint")


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue of valid trips per fleet and pickup hour, over streams."""
    root = job_dir(spark, "stream_hourly_revenue", data_dir)
    return streaming.stream_hourly_revenue(
        spark, _streams(spark, data_dir, _FLEETS), f"{root}/out", f"{root}/checkpoint"
    )


def stream_windowed_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-minute pickup windows per zone, finalised by the watermark."""
    root = job_dir(spark, "stream_windowed_trip_counts", data_dir)
    return streaming.stream_windowed_trip_counts(
        spark, _streams(spark, data_dir, _FLEETS), TripData(spark, data_dir).zones, f"{root}/out", f"{root}/checkpoint"
    )


def stream_late_trip_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips split into on-time and late records against the stream's watermark."""
    root = job_dir(spark, "stream_late_trip_side_output", data_dir)
    return streaming.stream_late_trip_side_output(
        spark, _streams(spark, data_dir, _FLEETS), TripData(spark, data_dir).zones, f"{root}/out", f"{root}/checkpoint"
    )


def late_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resent, new and repeated rows of the late yellow delivery, and its pickup range."""
    data = TripData(spark, data_dir)
    return incremental.late_delivery_summary(data.yellow, data.yellow_late, "yellow_late")


def publish_open_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips for public release, in groups of ten or more that are alike."""
    data = TripData(spark, data_dir)
    return open_trips.publish_open_trips(valid_trips(data.feeds()), data.zones)


REPORTED_RANGES = [
    (dt.date(2024, 12, 22), dt.date(2025, 1, 5)),
    (dt.date(2025, 2, 10), dt.date(2025, 2, 16)),
    (dt.date(2025, 1, 1), dt.date(2025, 3, 31)),
]


def date_range_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone statistics of three ranges of dates, before and after the late delivery."""
    data = TripData(spark, data_dir)
    inputs = data.identity("yellow_trips", "green_trips", "yellow_late", "taxi_zones")
    store = ReleaseStore(spark, job_dir(spark, "date_range_zone_stats", inputs))
    late = {YELLOW: incremental.new_delivery_rows(data.yellow_late, data.yellow)}
    before = range_statistics.add_trips(store, _table(spark, data_dir), "feeds")
    after = range_statistics.add_trips(store, enriched_trips(late, data.zones, TABLE_PROFILE), "late")
    ranges = spark.createDataFrame(REPORTED_RANGES, "range_start date, range_end date")

    def answered(release, after_delivery: bool) -> DataFrame:
        found = range_statistics.range_statistics(range_statistics.read_statistics(store, release), ranges)
        return found.select("range_start", "range_end", F.lit(after_delivery).alias("after_delivery"), *found.columns[2:])

    return answered(before, False).unionByName(answered(after, True))


def clustered_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips clustered by time and zone, and report how many files readers need."""
    ensure_checkpoint_dir(spark)
    inputs = TripData(spark, data_dir).identity("yellow_trips", "green_trips", "taxi_zones")
    store = ReleaseStore(spark, job_dir(spark, "clustered_trip_table", inputs))
    release = clustered.write_clustered(store, _table(spark, data_dir))
    return clustered.files_read(store.read(release, clustered.TABLE))
