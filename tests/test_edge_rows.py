"""Hand-computed answers on a few edge rows.

The trips and zones below are made up for the test: each row sits on or just
past one validity bound, crosses midnight, misses the lookup, or carries a
null where a report must still count the trip.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxilens.config import FILE_PROFILE, TABLE_PROFILE
from taxilens.plans import reports
from taxilens.plans.datasets import enriched_trips
from taxilens.sources.feeds import FEED_SCHEMA

T = dt.datetime

# trip_id, feed, pickup, dropoff, PU, DO, distance, fare, tip, total
EDGE_TRIPS = [
    (1, "yellow", T(2024, 1, 1, 8, 0), T(2024, 1, 1, 8, 10), 1, 2, 2.0, 10.0, 2.0, 13.0),
    (2, "green", T(2024, 1, 1, 9, 0), T(2024, 1, 1, 9, 1), 1, 3, 0.1, 2.0, 0.0, 3.0),
    (3, "yellow", T(2024, 1, 1, 23, 50), T(2024, 1, 2, 0, 20), 2, 1, 8.0, 30.0, 5.0, 36.0),
    (4, "green", T(2024, 1, 2, 10, 0), T(2024, 1, 2, 10, 40), 3, 99, 12.0, 40.0, None, 41.0),
    (5, "yellow", T(2024, 1, 2, 11, 0, 0, 900000), T(2024, 1, 2, 11, 1, 0, 100000), 99, 1, 1.0, 25.0, 4.0, 30.0),
    (6, "yellow", T(2024, 1, 2, 12, 0), T(2024, 1, 2, 12, 4), None, 1, 3.0, 9.0, 1.0, None),
    (7, "green", T(2024, 1, 7, 0, 0), T(2024, 1, 7, 0, 5), 4, 1, 2.0, 31.0, -1.0, 30.0),
    (8, "yellow", T(2024, 1, 2, 13, 0), T(2024, 1, 2, 13, 15), 99, 2, 6.0, 28.0, 4.0, 33.0),
    (9, "yellow", T(2024, 1, 3, 8, 0), T(2024, 1, 3, 8, 10), 5, 1, 0.09, 10.0, 1.0, 12.0),
    (10, "green", T(2024, 1, 3, 8, 0), T(2024, 1, 3, 8, 10), 5, 1, 1.0, 1.99, 1.0, 4.0),
    (11, "yellow", T(2024, 1, 3, 8, 0), T(2024, 1, 3, 8, 0, 59), 5, 1, 1.0, 10.0, 1.0, 12.0),
    (12, "green", T(2024, 1, 3, 8, 10), T(2024, 1, 3, 8, 0), 5, 1, 1.0, 10.0, 1.0, 12.0),
    (13, "yellow", T(2024, 1, 3, 8, 0), None, 5, 1, 1.0, 10.0, 1.0, 12.0),
    (14, "green", T(2024, 1, 3, 8, 0), T(2024, 1, 3, 8, 10), 5, 1, None, 10.0, 1.0, 12.0),
]

EDGE_ZONES = [(1, "Alpha", "North"), (2, "Beta", "North"), (3, "Beta", "South"), (4, None, "South"), (5, "Gamma", "South")]


@pytest.fixture(scope="module")
def edge_inputs(spark):
    rows = spark.createDataFrame(
        EDGE_TRIPS,
        "trip_id long, feed string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "PULocationID long, DOLocationID long, trip_distance double, fare_amount double, tip_amount double, "
        "total_amount double",
    )
    full = rows.select(
        "feed",
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in FEED_SCHEMA.fields
        ],
    )
    feeds = {label: full.where(F.col("feed") == label).drop("feed") for label in ("yellow", "green")}
    zones = spark.createDataFrame(EDGE_ZONES, "LocationID long, Zone string, Area string")
    return feeds, zones


def _rounded(df, key):
    out = {}
    for row in df.collect():
        d = row.asDict()
        out[tuple(d[k] for k in key)] = {k: (round(v + 1e-9, 4) if isinstance(v, float) else v) for k, v in d.items()}
    return out


def test_kept_rows(edge_inputs):
    feeds, zones = edge_inputs
    trips = enriched_trips(feeds, zones, TABLE_PROFILE)
    assert trips.count() == 8
    assert "Area" not in trips.columns


def test_zone_summary(edge_inputs):
    feeds, zones = edge_inputs
    got = _rounded(reports.zone_summary(enriched_trips(feeds, zones)), ["tpep_pickup_zone"])
    assert set(got) == {("Alpha",), ("Beta",), (None,)}
    alpha, beta, none = got[("Alpha",)], got[("Beta",)], got[(None,)]
    assert (alpha["total_trips"], alpha["avg_trip_distance"], alpha["avg_total_amount"]) == (2, 1.05, 8.0)
    assert (alpha["avg_tip_amount"], alpha["max_trip_distance"], alpha["min_tip_amount"]) == (1.0, 2.0, 0.0)
    assert (alpha["total_trip_amount"], alpha["yellow_share"], alpha["green_share"]) == (16.0, 0.5, 0.5)
    assert (beta["total_trips"], beta["avg_trip_distance"], beta["avg_total_amount"]) == (2, 10.0, 38.5)
    assert (beta["avg_tip_amount"], beta["max_trip_distance"], beta["min_tip_amount"]) == (5.0, 12.0, 5.0)
    assert beta["total_trip_amount"] == 77.0
    assert (none["total_trips"], none["avg_trip_distance"], none["avg_total_amount"]) == (4, 3.0, 31.0)
    assert (none["avg_tip_amount"], none["max_trip_distance"], none["min_tip_amount"]) == (2.0, 6.0, -1.0)
    assert (none["total_trip_amount"], none["yellow_share"], none["green_share"]) == (93.0, 0.75, 0.25)


def test_zone_statistics_has_no_revenue(edge_inputs):
    feeds, zones = edge_inputs
    stats = reports.zone_statistics(enriched_trips(feeds, zones, FILE_PROFILE))
    assert stats.columns[0] == "pickup_zone" and "total_trip_amount" not in stats.columns
    assert stats.count() == 3


def test_weekday_summary(edge_inputs):
    feeds, zones = edge_inputs
    got = _rounded(reports.weekday_summary(enriched_trips(feeds, zones)), ["pickup_day_of_week"])
    assert got[("Mon",)] == {
        "pickup_day_of_week": "Mon",
        "total_trips_per_day": 3,
        "avg_duration_per_zone": 13.6667,
        "high_fare_share": 0.0,
    }
    assert (got[("Tue",)]["total_trips_per_day"], got[("Tue",)]["avg_duration_per_zone"]) == (4, 15.0)
    assert got[("Tue",)]["high_fare_share"] == 0.25
    assert (got[("Sun",)]["total_trips_per_day"], got[("Sun",)]["high_fare_share"]) == (1, 1.0)


def test_zone_weekday_stats(edge_inputs):
    feeds, zones = edge_inputs
    got = _rounded(
        reports.zone_weekday_stats(enriched_trips(feeds, zones, FILE_PROFILE)), ["pickup_zone", "pickup_day_of_week"]
    )
    assert {k: (v["total_trips"], v["high_fare_share"]) for k, v in got.items()} == {
        ("Alpha", "Monday"): (2, 0.0),
        ("Beta", "Monday"): (1, 1.0),
        ("Beta", "Tuesday"): (1, 1.0),
        (None, "Tuesday"): (3, 0.3333),
        (None, "Sunday"): (1, 0.0),
    }


def test_repeated_lookup_row_doubles_trips(spark, edge_inputs):
    feeds, zones = edge_inputs
    doubled = zones.unionByName(zones.where(F.col("LocationID") == 1))
    summary = reports.zone_summary(enriched_trips(feeds, doubled))
    alpha = summary.where(F.col("tpep_pickup_zone") == "Alpha").first()
    assert alpha["total_trips"] == 4


def test_text_lookup_keys(spark, edge_inputs):
    feeds, zones = edge_inputs
    text = zones.select(F.col("LocationID").cast("string").alias("LocationID"), "Zone").unionByName(
        spark.createDataFrame([("not-a-number", "Nowhere")], "LocationID string, Zone string")
    )
    trips = enriched_trips(feeds, text)
    assert trips.where(F.col("tpep_pickup_zone") == "Nowhere").count() == 0
    assert trips.where(F.col("tpep_pickup_zone") == "Alpha").count() == 2
