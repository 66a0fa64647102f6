"""DataFrame -> DataFrame building blocks of the trip pipelines."""

from taxilens.operators.prepare import (
    add_time_features,
    filter_valid_trips,
    join_zone,
    tag_source,
    union_feeds,
    validity_checks,
    zone_names,
)

__all__ = [
    "add_time_features",
    "filter_valid_trips",
    "join_zone",
    "tag_source",
    "union_feeds",
    "validity_checks",
    "zone_names",
]
