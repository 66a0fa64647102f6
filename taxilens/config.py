"""Settings shared by the whole library.

Two output profiles exist because the two publishing jobs name and label the
same data differently: the table job keeps short weekday names and ``tpep_``
zone columns, the file job uses full weekday names and plain zone columns.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Validity bounds for a trip; all three are inclusive lower bounds.
MIN_TRIP_DISTANCE = 0.1
MIN_FARE_AMOUNT = 2.0
MIN_DURATION_MINUTES = 1.0

# Amount above which a trip counts as a high fare (strictly greater).
HIGH_FARE_THRESHOLD = 30.0

# Reporting period of the feeds: start inclusive, end exclusive, wall-clock.
PERIOD_START = dt.datetime(2025, 1, 1)
PERIOD_END = dt.datetime(2025, 4, 1)

# Fleet labels written to ``taxi_type``.
YELLOW = "yellow"
GREEN = "green"

# The 19 columns of a trip feed, in the order of the yellow feed.
FEED_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)


@dataclass(frozen=True)
class Profile:
    """Names and labels of one published variant of the trip dataset."""

    name: str
    weekday_pattern: str
    pickup_zone: str
    dropoff_zone: str
    duration_columns: tuple[str, ...]
    high_fare_column: str

    @property
    def duration(self) -> str:
        """The first duration column, the one the filter uses."""
        return self.duration_columns[0]


# Table profile: catalog tables raw_trips, zone_summary, zone_days_summary.
TABLE_PROFILE = Profile(
    name="table",
    weekday_pattern="E",
    pickup_zone="tpep_pickup_zone",
    dropoff_zone="tpep_dropoff_zone",
    duration_columns=("duration_min",),
    high_fare_column="fare_amount",
)

# File profile: dated Parquet reports zone_statistic and zone_days_statstic.
FILE_PROFILE = Profile(
    name="file",
    weekday_pattern="EEEE",
    pickup_zone="pickup_zone",
    dropoff_zone="dropoff_zone",
    duration_columns=("trip_duration_min", "duration_min"),
    high_fare_column="total_amount",
)
