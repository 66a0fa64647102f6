"""Trips under way, shared rides and busy periods against counts made trip by trip."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from taxilens.plans import timelines

TRIPS = "taxi_type string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long"
MIDNIGHT = dt.datetime(2025, 1, 2)


def _minutes(n: float) -> dt.timedelta:
    return dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up trips around midnights and full hours, with ties, repeats, trips of many days and a broken clock."""
    pick = random.Random(2)
    steps = [0, 0, 1, 5, 5 + 1 / 60_000_000, 10, 10 + 1 / 60_000_000, 59, 60, 65]
    found, at = [], MIDNIGHT - _minutes(90)
    for _ in range(160):
        at += _minutes(pick.choice(steps))
        length = pick.choice([1, 5, 10, 60, 3000])
        found.append((pick.choice(["yellow", "green"]), at, at + _minutes(length), pick.choice([1, 1, 2, None]), pick.choice([1, 2, None])))
    found += [found[0]] * 3 + [("green", dt.datetime(1969, 12, 31, 23, 58), dt.datetime(1970, 1, 1, 0, 1), 1, 1)]
    return found


def test_most_trips_at_one_moment(spark, rows):
    expected = []
    for fleet in ("yellow", "green"):
        trips = [r for r in rows if r[0] == fleet]
        for day in {r[1].date() for r in trips}:
            start = dt.datetime.combine(day, dt.time())
            moments = {start, *(r[1] for r in trips if r[1].date() == day)}
            peak = max((sum(r[1] <= m < r[2] for r in trips), start - m, m) for m in moments)
            expected.append((fleet, day, peak[0], peak[2]))
    found = timelines.trips_in_progress(spark.createDataFrame(rows, TRIPS).repartition(3))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_candidates_for_a_shared_ride(spark, rows):
    def near(a: tuple, b: tuple) -> bool:
        return None not in a[3:] and a[3:] == b[3:] and abs(a[1] - b[1]) <= _minutes(5)

    expected = [(a[0], a[1], a[3], a[4], sum(near(a, b) for i, b in enumerate(rows) if i != at)) for at, a in enumerate(rows)]
    found = timelines.shared_ride_candidates(spark.createDataFrame(rows, TRIPS).repartition(3))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_periods_without_a_long_pause(spark, rows):
    pickups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[1]):
        if row[3] is not None:
            periods = pickups[row[3]]
            if periods and row[1] - periods[-1][1] <= _minutes(10):
                periods[-1] = (periods[-1][0], row[1], periods[-1][2] + 1)
            else:
                periods.append((row[1], row[1], 1))
    expected = sorted((zone, *period) for zone, periods in pickups.items() for period in periods)
    found = timelines.zone_busy_periods(spark.createDataFrame(rows, TRIPS).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected


def test_no_trips(spark):
    none = spark.createDataFrame([], TRIPS)
    for report in (timelines.trips_in_progress, timelines.shared_ride_candidates, timelines.zone_busy_periods):
        assert report(none).isEmpty()
