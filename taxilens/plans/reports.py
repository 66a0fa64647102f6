"""Reports over the enriched trip dataset.

Every report is one ``groupBy().agg()`` (or a rollup) on top of the enriched
trips, so Spark aggregates partially on each partition before the shuffle.
A pickup zone that holds a third of all trips is therefore reduced to one
partial row per partition before anything moves.  Steps that rank or run
totals work on the aggregated rows only, never on trip rows.

Zone names are grouping keys as stored: exact comparison, ids sharing a name
merge, and unknown ids, null ids and null names fall into one null group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens import config
from taxilens.config import FILE_PROFILE, TABLE_PROFILE, Profile
from taxilens.functions import count_where, pickup_date, pickup_month, share_where, week_start
from taxilens.session import ensure_checkpoint_dir

WEEKDAYS_SHORT = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _fleet_shares() -> list[Column]:
    return [
        share_where(F.col("taxi_type") == config.YELLOW).alias("yellow_share"),
        share_where(F.col("taxi_type") == config.GREEN).alias("green_share"),
    ]


def zone_summary(enriched: DataFrame, profile: Profile = TABLE_PROFILE, with_revenue: bool = True) -> DataFrame:
    """Per pickup zone: volume, means, extremes, revenue and fleet shares."""
    measures = [
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.max("trip_distance").alias("max_trip_distance"),
        F.min("tip_amount").alias("min_tip_amount"),
    ]
    if with_revenue:
        measures.append(F.sum("total_amount").alias("total_trip_amount"))
    return enriched.groupBy(profile.pickup_zone).agg(*measures, *_fleet_shares())


def zone_statistics(enriched_file: DataFrame) -> DataFrame:
    """The file profile's zone report: the zone summary without revenue."""
    return zone_summary(enriched_file, FILE_PROFILE, with_revenue=False)


def dropoff_zone_summary(enriched: DataFrame) -> DataFrame:
    """Per dropoff zone: volume, means, revenue and fleet shares."""
    return enriched.groupBy("tpep_dropoff_zone").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.sum("total_amount").alias("total_trip_amount"),
        *_fleet_shares(),
    )


def weekday_summary(enriched: DataFrame, threshold: float = config.HIGH_FARE_THRESHOLD) -> DataFrame:
    """Per short weekday: trips, mean duration and share with fare above the threshold.

    The duration column keeps its historical name ``avg_duration_per_zone``
    although no zone is involved.
    """
    return enriched.groupBy("pickup_day_of_week").agg(
        F.count(F.lit(1)).alias("total_trips_per_day"),
        F.avg("duration_min").alias("avg_duration_per_zone"),
        share_where(F.col("fare_amount") > threshold).alias("high_fare_share"),
    )


def zone_weekday_stats(enriched_file: DataFrame, threshold: float = config.HIGH_FARE_THRESHOLD) -> DataFrame:
    """Per pickup zone and full weekday: trips and share with total above the threshold."""
    return enriched_file.groupBy("pickup_zone", "pickup_day_of_week").agg(
        F.count(F.lit(1)).alias("total_trips"),
        share_where(F.col("total_amount") > threshold).alias("high_fare_share"),
    )


def monthly_zone_revenue(enriched: DataFrame) -> DataFrame:
    """Per pickup month and pickup zone: trips, revenue and tips."""
    return enriched.groupBy(pickup_month().alias("pickup_month"), "tpep_pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )


def payment_mix_by_zone(enriched: DataFrame) -> DataFrame:
    """Per pickup zone: shares of card, cash and all other payments."""
    card = F.col("payment_type") == 1
    cash = F.col("payment_type") == 2
    return enriched.groupBy("tpep_pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        share_where(card).alias("card_share"),
        share_where(cash).alias("cash_share"),
        share_where(~F.coalesce(card | cash, F.lit(False))).alias("other_share"),
    )


SURCHARGE_COLUMNS = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def surcharge_totals_by_month(enriched: DataFrame) -> DataFrame:
    """Per pickup month and fleet: trips and the total of each fee and surcharge."""
    return enriched.groupBy(pickup_month().alias("pickup_month"), "taxi_type").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.sum(c).alias(c) for c in SURCHARGE_COLUMNS],
    )


def zone_weekday_pivot(enriched: DataFrame) -> DataFrame:
    """One row per pickup zone with its trips on each weekday as columns.

    Written as seven conditional counts in one aggregate rather than a
    pivot, which would need a second aggregation over (zone, weekday).
    """
    day = F.col("pickup_day_of_week")
    return enriched.groupBy("tpep_pickup_zone").agg(
        *[count_where(day == d).alias(f"trips_{d.lower()}") for d in WEEKDAYS_SHORT]
    )


def distinct_dropoffs_per_zone(enriched: DataFrame) -> DataFrame:
    """Per pickup zone: trips and exact distinct dropoff ids and dropoff names.

    Trips are first reduced to one row per (pickup zone, dropoff id, dropoff
    name) with partial aggregation; the two distinct counts (which Spark
    evaluates by expanding each input row once per distinct column) then run
    on those few rows instead of on every trip.
    """
    combos = enriched.groupBy("tpep_pickup_zone", "DOLocationID", "tpep_dropoff_zone").agg(
        F.count(F.lit(1)).alias("_trips")
    )
    return combos.groupBy("tpep_pickup_zone").agg(
        F.sum("_trips").alias("trips"),
        F.count_distinct("DOLocationID").alias("distinct_dropoff_ids"),
        F.count_distinct("tpep_dropoff_zone").alias("distinct_dropoff_zones"),
    )


def trip_distance_histogram(enriched: DataFrame, top_bucket: int = 50) -> DataFrame:
    """Per fleet: trips in one-mile distance buckets, the top bucket open-ended.

    NaN distances land in the top bucket, since NaN sorts above every number.
    """
    d = F.col("trip_distance")
    bucket = F.when(d < top_bucket, F.floor(d).cast("int")).otherwise(F.lit(top_bucket))
    counts = enriched.groupBy("taxi_type", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))
    fleet = Window.partitionBy("taxi_type")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(fleet))


def running_daily_revenue(enriched: DataFrame) -> DataFrame:
    """Per fleet and pickup date: revenue and its running total in date order."""
    daily = enriched.groupBy("taxi_type", pickup_date().alias("pickup_date")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")
    )
    running = (
        Window.partitionBy("taxi_type")
        .orderBy("pickup_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(running))


def week_over_week_zone_change(enriched: DataFrame) -> DataFrame:
    """Per pickup zone and ISO week: trips, the previous week's trips and the change."""
    weekly = enriched.groupBy("tpep_pickup_zone", week_start().alias("week_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    by_zone = Window.partitionBy("tpep_pickup_zone").orderBy("week_start")
    prev_week = F.lag("week_start").over(by_zone)
    prev_trips = F.when(prev_week == F.date_sub("week_start", 7), F.lag("trips").over(by_zone)).otherwise(
        F.lit(0).cast("bigint")
    )
    return weekly.withColumn("prev_week_trips", prev_trips).withColumn(
        "change", F.col("trips") - F.col("prev_week_trips")
    )


def busiest_hour_per_zone(enriched: DataFrame) -> DataFrame:
    """Per pickup zone: the hour with most pickups (ties to the earliest hour)."""
    hourly = enriched.groupBy("tpep_pickup_zone", "pickup_hour").agg(F.count(F.lit(1)).alias("hour_trips"))
    zone = Window.partitionBy("tpep_pickup_zone")
    ranked = zone.orderBy(F.desc("hour_trips"), F.asc("pickup_hour"))
    return (
        hourly.withColumn("zone_trips", F.sum("hour_trips").over(zone))
        .withColumn("_n", F.row_number().over(ranked))
        .where(F.col("_n") == 1)
        .select(
            "tpep_pickup_zone",
            F.col("pickup_hour").alias("busiest_hour"),
            "hour_trips",
            "zone_trips",
            (F.col("hour_trips") / F.col("zone_trips")).alias("hour_share"),
        )
    )


def zone_share_of_trips(enriched: DataFrame) -> DataFrame:
    """Per pickup zone: share of all trips, volume rank and cumulative share.

    The ranking window has no partition key, but it runs over one row per
    zone after the aggregation, which the size of the lookup bounds.
    """
    zones = enriched.groupBy("tpep_pickup_zone").agg(F.count(F.lit(1)).alias("trips"))
    everything = Window.partitionBy()
    by_volume = Window.orderBy(F.desc("trips"))
    cumulative = Window.orderBy(F.desc("trips"), F.asc_nulls_last("tpep_pickup_zone")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        zones.withColumn("share", F.col("trips") / F.sum("trips").over(everything))
        .withColumn("volume_rank", F.rank().over(by_volume))
        .withColumn("cumulative_share", F.sum("share").over(cumulative))
    )


def vendor_summary(enriched: DataFrame) -> DataFrame:
    """Per fleet and meter vendor: trips, mean fare, store-and-forward and missing-passenger shares."""
    return enriched.groupBy("taxi_type", "VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        share_where(F.col("store_and_fwd_flag") == "Y").alias("store_and_forward_share"),
        share_where(F.col("passenger_count").isNull()).alias("missing_passenger_share"),
    )


def passenger_count_distribution(enriched: DataFrame) -> DataFrame:
    """Per fleet and passenger count (null included): trips, share and mean total."""
    counts = enriched.groupBy("taxi_type", "passenger_count").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("total_amount").alias("avg_total_amount"),
    )
    fleet = Window.partitionBy("taxi_type")
    return counts.select(
        "taxi_type",
        "passenger_count",
        "trips",
        (F.col("trips") / F.sum("trips").over(fleet)).alias("share"),
        "avg_total_amount",
    )


def speed_outlier_trips(enriched: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Trips whose average speed exceeds ``max_mph``; a pure filter, no shuffle."""
    mph = F.col("trip_distance") / (F.col("duration_min") / 60)
    return (
        enriched.withColumn("avg_mph", mph)
        .where(F.col("avg_mph") > max_mph)
        .select(
            "taxi_type",
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            "PULocationID",
            "DOLocationID",
            "trip_distance",
            "duration_min",
            "fare_amount",
            "avg_mph",
        )
    )


def median_fare_by_zone(enriched: DataFrame) -> DataFrame:
    """Per pickup zone: exact median and 90th percentile of fare.

    Trips are counted per zone and fare first, so only distinct fares (cents
    over a bounded range) reach the percentiles, weighted by their counts.
    """
    fares = enriched.groupBy("tpep_pickup_zone", "fare_amount").agg(F.count(F.lit(1)).alias("_n"))
    return fares.groupBy("tpep_pickup_zone").agg(
        F.sum("_n").alias("trips"),
        F.percentile("fare_amount", 0.5, F.col("_n")).alias("median_fare"),
        F.percentile("fare_amount", 0.9, F.col("_n")).alias("p90_fare"),
    )


def high_fare_rule_comparison(enriched: DataFrame, threshold: float = config.HIGH_FARE_THRESHOLD) -> DataFrame:
    """Per pickup zone: how often the fare rule and the total rule agree."""
    fare_high = F.coalesce(F.col("fare_amount") > threshold, F.lit(False))
    total_high = F.coalesce(F.col("total_amount") > threshold, F.lit(False))
    return enriched.groupBy("tpep_pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(fare_high & total_high).alias("both_high"),
        F.count_if(fare_high & ~total_high).alias("fare_only"),
        F.count_if(~fare_high & total_high).alias("total_only"),
        F.count_if(~fare_high & ~total_high).alias("neither"),
    )


def _top_with_ties(df: DataFrame, value: str, n: int, rank_name: str) -> DataFrame:
    """Rows whose rank by ``value`` (descending, nulls last) is at most ``n``.

    ``df`` is an aggregate; it is checkpointed once so the cut and the
    ranking read it instead of recomputing it from the trips.  The cut value
    comes from a top-n (per-partition top-n, then one small merge); only rows
    at or above it reach the ranking window.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    cut = df.where(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(n).select(F.min(value))
    kept = df.where((F.col(value) >= cut.scalar()) | F.col(value).isNull())
    ranked = kept.withColumn(rank_name, F.rank().over(Window.orderBy(F.desc_nulls_last(value))))
    return ranked.where(F.col(rank_name) <= n)


def top_zone_pairs(enriched: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest named pickup-dropoff zone pairs, ties at the cut kept."""
    pairs = (
        enriched.where(F.col("tpep_pickup_zone").isNotNull() & F.col("tpep_dropoff_zone").isNotNull())
        .groupBy("tpep_pickup_zone", "tpep_dropoff_zone")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_min").alias("avg_duration_min"))
    )
    top = _top_with_ties(pairs, "trips", n, "pair_rank")
    return top.select("pair_rank", "tpep_pickup_zone", "tpep_dropoff_zone", "trips", "avg_duration_min")


def top_zones_by_revenue(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` named pickup zones with most revenue, ties at the cut kept."""
    zones = (
        enriched.where(F.col("tpep_pickup_zone").isNotNull())
        .groupBy("tpep_pickup_zone")
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("trips"))
    )
    top = _top_with_ties(zones, "revenue", n, "revenue_rank")
    return top.select("revenue_rank", "tpep_pickup_zone", "revenue", "trips")


def top_zones_per_weekday(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Per short weekday: the ``n`` named pickup zones with most trips, ties kept."""
    counts = (
        enriched.where(F.col("tpep_pickup_zone").isNotNull())
        .groupBy("pickup_day_of_week", "tpep_pickup_zone")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    day = Window.partitionBy("pickup_day_of_week").orderBy(F.desc("trips"))
    return (
        counts.withColumn("zone_rank", F.rank().over(day))
        .where(F.col("zone_rank") <= n)
        .select("pickup_day_of_week", "zone_rank", "tpep_pickup_zone", "trips")
    )


def airport_trip_summary(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips to, from or within airport zones, by direction and fleet.

    Airport ids are the distinct ids with an ``Airports`` lookup row, so a
    repeated lookup row does not repeat a trip.
    """
    airports = (
        zones.where(F.col("service_zone") == "Airports")
        .select(F.col("LocationID").try_cast("bigint").alias("_airport"))
        .where(F.col("_airport").isNotNull())
        .distinct()
    )
    pu = airports.select(F.col("_airport").alias("_pu_airport"))
    do = airports.select(F.col("_airport").alias("_do_airport"))
    flagged = valid.join(pu, valid["PULocationID"] == pu["_pu_airport"], "left").join(
        do, valid["DOLocationID"] == do["_do_airport"], "left"
    )
    from_airport = F.col("_pu_airport").isNotNull()
    to_airport = F.col("_do_airport").isNotNull()
    direction = (
        F.when(from_airport & to_airport, "within_airport")
        .when(from_airport, "from_airport")
        .when(to_airport, "to_airport")
    )
    return (
        flagged.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .groupBy("direction", "taxi_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("tolls_amount").alias("avg_tolls"),
            F.sum("airport_fee").alias("airport_fees"),
        )
    )


def rolling_7day_zone_trips(enriched: DataFrame) -> DataFrame:
    """Per pickup zone and day: trips that day and over the trailing seven days."""
    daily = enriched.groupBy("tpep_pickup_zone", pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    trailing = (
        Window.partitionBy("tpep_pickup_zone").orderBy(F.unix_date("pickup_date")).rangeBetween(-6, 0)
    )
    return daily.withColumn("trips_7d", F.sum("trips").over(trailing))


def fleet_share_by_week(enriched: DataFrame) -> DataFrame:
    """Per ISO week: trips of each fleet and the green fleet's share."""
    return (
        enriched.groupBy(week_start().alias("week_start"))
        .agg(
            count_where(F.col("taxi_type") == config.YELLOW).alias("yellow_trips"),
            count_where(F.col("taxi_type") == config.GREEN).alias("green_trips"),
        )
        .withColumn("green_share", F.col("green_trips") / (F.col("yellow_trips") + F.col("green_trips")))
    )


def tip_rate_by_payment_type(enriched: DataFrame) -> DataFrame:
    """Per fleet and payment type: trips, tipped share and mean tip per fare dollar."""
    tip_fraction = F.when(
        F.col("tip_amount").isNotNull() & (F.col("fare_amount") > 0), F.col("tip_amount") / F.col("fare_amount")
    )
    return enriched.groupBy("taxi_type", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        share_where(F.col("tip_amount") > 0).alias("tipped_share"),
        F.avg(tip_fraction).alias("avg_tip_fraction"),
    )


def fare_per_mile_by_zone(enriched: DataFrame) -> DataFrame:
    """Per pickup zone: mean fare per mile and per minute."""
    return enriched.groupBy("tpep_pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("fare_amount") / F.col("trip_distance")).alias("avg_fare_per_mile"),
        F.avg(F.col("fare_amount") / F.col("duration_min")).alias("avg_fare_per_minute"),
    )


def zone_weekday_rollup(enriched: DataFrame) -> DataFrame:
    """Trips and revenue per zone and weekday, per zone and overall, in one rollup.

    ``level`` comes from the grouping id, so a null zone name stays apart
    from a rolled-up key.
    """
    rolled = enriched.rollup("tpep_pickup_zone", "pickup_day_of_week").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "zone_day").when(F.col("_gid") == 1, "zone").otherwise("all")
    return rolled.select(
        level.alias("level"), "tpep_pickup_zone", "pickup_day_of_week", "trips", "revenue"
    )


def zone_pair_flows(enriched: DataFrame) -> DataFrame:
    """Origin-destination matrix of zone names, nulls as their own value."""
    return enriched.groupBy("tpep_pickup_zone", "tpep_dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.sum("total_amount").alias("revenue"),
    )


def hourly_demand(enriched: DataFrame) -> DataFrame:
    """Per short weekday and pickup hour: trips, mean duration and mean fare."""
    return enriched.groupBy("pickup_day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def daily_fleet_volume(enriched: DataFrame) -> DataFrame:
    """Per pickup date and fleet: trips, revenue, tips and mean distance."""
    return enriched.groupBy(pickup_date().alias("pickup_date"), "taxi_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def borough_summary(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough: trips, revenue, mean distance and yellow share."""
    from taxilens.operators.prepare import join_zone, zone_names

    with_borough = join_zone(valid, zone_names(zones, "Borough"), "PULocationID", "pickup_borough")
    return with_borough.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        share_where(F.col("taxi_type") == config.YELLOW).alias("yellow_share"),
    )
