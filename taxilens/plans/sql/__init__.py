"""DuckDB SQL that states what each report returns.

These are the tests' independent statement of the results: each ``.sql`` file
in this folder is a query over views named after the input tables
(``yellow_trips``, ``green_trips``, ``yellow_late``, ``taxi_zones``) and may
use the shared relations defined in :data:`TRIP_BASE_SQL`: ``unified``,
``valid``, ``enriched_table`` and ``enriched_file``.
"""

from __future__ import annotations

from importlib import resources

from taxilens.config import FEED_COLUMNS

_FEED_LIST = ", ".join(
    "CAST(passenger_count AS DOUBLE) AS passenger_count" if c == "passenger_count" else c for c in FEED_COLUMNS
)
_REST = ", ".join(f"v.{c}" for c in FEED_COLUMNS if c not in ("PULocationID", "DOLocationID"))

# Shared relations: the merged feeds, the valid trips and both enriched profiles.
TRIP_BASE_SQL = f"""
unified AS (
    SELECT {_FEED_LIST}, 'yellow' AS taxi_type FROM yellow_trips
    UNION ALL
    SELECT {_FEED_LIST}, 'green' AS taxi_type FROM green_trips
),
timed AS (
    SELECT *,
           (epoch(date_trunc('second', tpep_dropoff_datetime))
            - epoch(date_trunc('second', tpep_pickup_datetime))) / CAST(60 AS DOUBLE) AS duration_min
    FROM unified
),
valid AS (
    SELECT * FROM timed
    WHERE trip_distance >= CAST(0.1 AS DOUBLE)
      AND fare_amount >= CAST(2.0 AS DOUBLE)
      AND duration_min >= CAST(1.0 AS DOUBLE)
),
zone_keys AS (
    SELECT TRY_CAST(LocationID AS BIGINT) AS zone_key, Zone AS zone_name FROM taxi_zones
),
enriched_table AS (
    SELECT v.DOLocationID, v.PULocationID, {_REST}, v.taxi_type, v.duration_min,
           CAST(hour(v.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           strftime(v.tpep_pickup_datetime, '%a') AS pickup_day_of_week,
           pz.zone_name AS tpep_pickup_zone,
           dz.zone_name AS tpep_dropoff_zone
    FROM valid v
    LEFT JOIN zone_keys pz ON v.PULocationID = pz.zone_key
    LEFT JOIN zone_keys dz ON v.DOLocationID = dz.zone_key
),
enriched_file AS (
    SELECT v.DOLocationID, v.PULocationID, {_REST}, v.taxi_type,
           v.duration_min AS trip_duration_min,
           CAST(hour(v.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           strftime(v.tpep_pickup_datetime, '%A') AS pickup_day_of_week,
           v.duration_min AS duration_min,
           pz.zone_name AS pickup_zone,
           dz.zone_name AS dropoff_zone
    FROM valid v
    LEFT JOIN zone_keys pz ON v.PULocationID = pz.zone_key
    LEFT JOIN zone_keys dz ON v.DOLocationID = dz.zone_key
)
"""


def sql_statement(name: str) -> str:
    """The full DuckDB statement for one report, shared relations included."""
    return with_trip_relations(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def with_trip_relations(text: str) -> str:
    """Prefix a statement with the shared relations it may use."""
    body = text.strip().rstrip(";")
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {TRIP_BASE_SQL},{body[14:]}"
    if body[:4].upper() == "WITH":
        return f"WITH {TRIP_BASE_SQL},{body[4:]}"
    return f"WITH {TRIP_BASE_SQL}\n{body}"


def sql_statements() -> dict[str, str]:
    """Every report that has a SQL statement, by name."""
    names = sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
    return {name: sql_statement(name) for name in names}
