"""Batch and streaming analytics for taxi trip feeds on Apache Spark.

The library merges the Parquet feeds of several fleets, drops implausible trips,
adds duration, pickup hour, weekday and zone names, and builds reports on the
result.  Every step is a DataFrame transformation that Catalyst plans and
optimises; nothing is collected to the driver.
"""

from taxilens.config import FILE_PROFILE, TABLE_PROFILE, Profile

__all__ = ["FILE_PROFILE", "TABLE_PROFILE", "Profile"]
