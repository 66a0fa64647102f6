"""Reports on what happens at the same time: trips under way, shared rides, busy periods.

Time is cut into blocks, so the busiest zone or fleet is worked on by many
tasks.  What reaches from one block into the next travels as one row per
block: a running total, the trips close to the border, or the first and last
period of a block.  No pair of trips is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import pickup_date

SHARED_RIDE_MINUTES = 5
BUSY_PAUSE_MINUTES = 10
MICROS_A_MINUTE = 60_000_000
MICROS_AN_HOUR = 60 * MICROS_A_MINUTE


def _micros(moment: str | Column) -> Column:
    """Microseconds of a wall-clock time, counted as if it were UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(moment) if isinstance(moment, str) else moment)


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per fleet and pickup date, the most trips under way at one moment, and the earliest such moment.

    A trip counts from its pickup up to, but without, its dropoff, also on later
    dates.  Every pickup adds one and every dropoff takes one away.  These
    changes are summed per moment and per hour; the total at the start of each
    hour then lets every hour be followed by itself.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    # The start of each date with a pickup is a moment to look at, even if nothing changes then.
    midnight = pickup_date(pickup).cast("timestamp_ntz")

    def event(moment: Column, change: int, listed: bool) -> Column:
        return F.struct(moment.alias("at"), F.lit(change).cast("long").alias("change"), F.lit(listed).alias("listed"))

    events = trips.select("taxi_type", F.inline(F.array(event(pickup, 1, False), event(dropoff, -1, False), event(midnight, 0, True))))
    changes = (
        events.groupBy("taxi_type", "at")
        .agg(F.sum("change").alias("change"), F.max("listed").alias("listed"))
        .withColumn("hour", F.floor(_micros("at") / MICROS_AN_HOUR))
    )
    before = Window.partitionBy("taxi_type").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        changes.groupBy("taxi_type", "hour")
        .agg(F.sum("change").alias("change"))
        .select("taxi_type", "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    )
    so_far = Window.partitionBy("taxi_type", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    under_way = changes.withColumn("since", F.sum("change").over(so_far)).join(hours, ["taxi_type", "hour"])
    trips_then = F.col("carried") + F.col("since")
    return (
        under_way.groupBy("taxi_type", pickup_date("at").alias("pickup_date"))
        .agg(
            F.max(trips_then).alias("peak_trips"),
            F.max(F.struct(trips_then, -_micros("at"), F.col("at").alias("at")))["at"].alias("peak_at"),
            F.max("listed").alias("listed"),
        )
        .where("listed")
        .drop("listed")
    )


def shared_ride_candidates(trips: DataFrame, minutes: int = SHARED_RIDE_MINUTES) -> DataFrame:
    """For every trip, how many others start within ``minutes`` of it between the same two zones.

    Trips without a pickup or dropoff zone match nothing.  Each hour of a pair
    of zones is counted by itself, with copies of the trips of its neighbours
    that start close enough.  The count is the difference of two running
    counts, so a crowded hour takes no longer for each of its trips.
    """
    reach = minutes * MICROS_A_MINUTE
    columns = ["taxi_type", "tpep_pickup_datetime", "PULocationID", "DOLocationID"]
    placed = trips.select(*columns, _micros("tpep_pickup_datetime").alias("at"))
    routed = placed.where("PULocationID is not null and DOLocationID is not null")
    hour = F.floor(F.col("at") / MICROS_AN_HOUR)
    first, last = (F.floor((F.col("at") + shift) / MICROS_AN_HOUR) for shift in (-reach, reach))
    spread = routed.withColumn("own_hour", hour).withColumn("hour", F.explode(F.sequence(first, last)))
    alike = Window.partitionBy("PULocationID", "DOLocationID", "hour").orderBy("at")
    upto, earlier = (alike.rangeBetween(Window.unboundedPreceding, end) for end in (reach, -reach - 1))
    near = F.count("*").over(upto) - F.count("*").over(earlier) - 1
    counted = spread.withColumn("candidates", near).where("hour = own_hour").select(*columns, "candidates")
    alone = placed.where("PULocationID is null or DOLocationID is null").select(*columns, F.lit(0).cast("long").alias("candidates"))
    return counted.unionByName(alone)


def _joined_periods(periods: DataFrame, blocks: list[str], pause: int) -> DataFrame:
    """Join periods of a block that follow one another within ``pause`` microseconds."""
    in_order = Window.partitionBy(*blocks).orderBy("first")
    paused = F.col("first") - F.lag("last").over(in_order) > pause
    return (
        periods.withColumn("paused", F.coalesce(paused, F.lit(False)))
        .withColumn("period", F.sum(F.col("paused").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*blocks, "period")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))
        .drop("period")
    )


def zone_busy_periods(trips: DataFrame, minutes: int = BUSY_PAUSE_MINUTES) -> DataFrame:
    """Per pickup zone, the periods in which no two pickups in a row are more than ``minutes`` apart.

    Periods are found within each day first.  A day leaves at most one period
    for every pause, so joining them across days handles few rows per zone.
    """
    pause = minutes * MICROS_A_MINUTE
    moments = (
        trips.where("PULocationID is not null")
        .groupBy(F.col("PULocationID").alias("location_id"), _micros("tpep_pickup_datetime").alias("first"))
        .agg(F.count("*").alias("trips"))
        .withColumn("last", F.col("first"))
        .withColumn("day", F.floor(F.col("first") / (24 * MICROS_AN_HOUR)))
    )
    daily = _joined_periods(moments, ["location_id", "day"], pause)
    whole = _joined_periods(daily, ["location_id"], pause)

    def moment(micros: str) -> Column:
        return F.timestamp_add("MICROSECOND", F.col(micros), F.lit("1970-01-01").cast("timestamp_ntz"))

    return whole.select("location_id", moment("first").alias("period_start"), moment("last").alias("period_end"), "trips")
