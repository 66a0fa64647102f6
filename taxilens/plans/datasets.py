"""The enriched trip dataset, in the table and the file profile.

One plan: tag and merge the feeds, compute the duration, filter, add time
features, then look up pickup and dropoff zone names through two joins, for
which Spark broadcasts a lookup of ordinary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from taxilens.config import TABLE_PROFILE, Profile
from taxilens.operators.prepare import (
    add_time_features,
    join_zone,
    valid_trips,
    zone_names,
)


def enriched_trips(
    feeds: dict[str, DataFrame],
    zones: DataFrame,
    profile: Profile = TABLE_PROFILE,
) -> DataFrame:
    """Valid trips of all feeds with time features and zone names.

    Columns: ``DOLocationID``, ``PULocationID``, the other feed columns in the
    first feed's order, ``taxi_type``, the profile's duration, hour and weekday
    columns, then the pickup and dropoff zone names.  Only the lookup's key
    and ``Zone`` are used, so no other lookup column can clash.
    """
    trips = add_time_features(valid_trips(feeds, profile.duration), profile)
    lookup = zone_names(zones)
    trips = join_zone(trips, lookup, "PULocationID", profile.pickup_zone)
    trips = join_zone(trips, lookup, "DOLocationID", profile.dropoff_zone)
    front = ["DOLocationID", "PULocationID"]
    rest = [c for c in trips.columns if c not in front]
    return trips.select(*front, *rest)
