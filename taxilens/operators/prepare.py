"""Merging, cleaning and enriching trip feeds.

Scale notes
-----------
* The validity filter is a plain conjunction of built-in comparisons, so the
  distance and fare bounds reach the Parquet scan as pushed filters.  The
  duration bound is computed and is evaluated right after the scan, in the
  same code-generated stage.
* The zone lookup is a dimension of a few hundred rows.  It is projected to
  key and name and broadcast, so trip rows are never shuffled for the lookup
  and a zone holding a third of all trips costs nothing extra.  Spark
  broadcasts it by its size; a lookup above the bound is joined with a shuffle
  instead, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens import config
from taxilens.config import Profile
from taxilens.functions import duration_minutes, pickup_hour, weekday_name


def tag_source(df: DataFrame, label: str, column: str = "taxi_type") -> DataFrame:
    """Add a constant column naming the fleet a feed comes from."""
    return df.withColumn(column, F.lit(label))


def union_feeds(feeds: dict[str, DataFrame], column: str = "taxi_type") -> DataFrame:
    """Tag each feed with its label and concatenate them by column name.

    Repeats are kept and nothing is filtered.  Numeric types widen (a bigint
    ``passenger_count`` becomes double); a feed lacking a column of another,
    or carrying an extra one, fails analysis instead of producing nulls.
    """
    tagged = [tag_source(df, label, column) for label, df in feeds.items()]
    return reduce(lambda left, right: left.unionByName(right), tagged)


def validity_checks(duration_col: str = "duration_min") -> dict[str, Column]:
    """The three validity rules as predicates that are true when a rule is broken.

    Bounds are inclusive, a null tested value breaks the rule, and NaN passes
    (Spark orders NaN above every number).
    """
    return {
        "distance": ~F.coalesce(F.col("trip_distance") >= config.MIN_TRIP_DISTANCE, F.lit(False)),
        "fare": ~F.coalesce(F.col("fare_amount") >= config.MIN_FARE_AMOUNT, F.lit(False)),
        "duration": ~F.coalesce(F.col(duration_col) >= config.MIN_DURATION_MINUTES, F.lit(False)),
    }


def filter_valid_trips(df: DataFrame, duration_col: str = "duration_min") -> DataFrame:
    """Keep trips of at least 0.1 mile, $2.00 fare and one minute.

    Written as a plain conjunction: a null comparison drops the row, and the
    two feed-column bounds are pushed down to the Parquet reader.
    """
    return df.where(
        (F.col("trip_distance") >= config.MIN_TRIP_DISTANCE)
        & (F.col("fare_amount") >= config.MIN_FARE_AMOUNT)
        & (F.col(duration_col) >= config.MIN_DURATION_MINUTES)
    )


def add_time_features(df: DataFrame, profile: Profile) -> DataFrame:
    """Append pickup hour and weekday (and the file profile's duration copy)."""
    columns = {
        "pickup_hour": pickup_hour(),
        "pickup_day_of_week": weekday_name(pattern=profile.weekday_pattern),
    }
    for extra in profile.duration_columns[1:]:
        columns[extra] = F.col(profile.duration)
    return df.withColumns(columns)


def zone_names(zones: DataFrame, value: str = "Zone") -> DataFrame:
    """Project a lookup to an integer key and one value column.

    A text key is cast with ``try_cast``: a key that is not a valid integer
    matches nothing instead of failing the job.  Rows are not deduplicated, so
    a repeated lookup row multiplies the trips that match it.
    """
    return zones.select(
        F.col("LocationID").try_cast("bigint").alias("_zone_key"),
        F.col(value).alias("_zone_value"),
    )


def join_zone(trips: DataFrame, lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Left-join a projected lookup (see :func:`zone_names`) on ``key``.

    Unmatched or null keys give a null ``name``; every matching lookup row
    yields one output row.
    """
    joined = trips.join(lookup, trips[key] == lookup["_zone_key"], "left")
    return joined.withColumnRenamed("_zone_value", name).drop("_zone_key")


def valid_trips(feeds: dict[str, DataFrame], duration_col: str = "duration_min") -> DataFrame:
    """Merged, tagged feeds with the duration column, filtered to valid trips."""
    unified = union_feeds(feeds).withColumn(duration_col, duration_minutes())
    return filter_valid_trips(unified, duration_col)
