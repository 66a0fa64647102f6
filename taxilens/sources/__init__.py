"""Readers for trip feeds, the zone lookup and published tables."""

from taxilens.sources.feeds import FEED_SCHEMA, TripData, read_feed
from taxilens.sources.lookup import read_zone_csv, read_zone_lookup
from taxilens.sources.tables import preview_rows, read_table

__all__ = [
    "FEED_SCHEMA",
    "TripData",
    "preview_rows",
    "read_feed",
    "read_table",
    "read_zone_csv",
    "read_zone_lookup",
]
