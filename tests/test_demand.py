"""Shifts of demand against all possible divisions, and with steps that the test builds."""

from __future__ import annotations

import datetime as dt

import numpy as np

from taxilens.plans.demand import demand_shifts, divide_days

WEEK = np.array([30, 32, 35, 33, 50, 80, 70])


def _cost(x: np.ndarray, starts: tuple[int, ...]) -> float:
    total = 0.0
    for a, b in zip(starts, (*starts[1:], len(x))):
        total += 40 + sum(((x[a:b][d::7] - x[a:b][d::7].mean()) ** 2).sum() for d in range(min(7, b - a)))
    return total


def test_division_is_the_cheapest():
    random = np.random.default_rng(5)
    for _ in range(20):
        trips = random.poisson(np.repeat(random.integers(0, 60, 3), (15, 14, 18)))
        x, days = 2 * np.sqrt(trips), len(trips)
        divisions = [(0,), *((0, a) for a in range(14, days - 13)), *((0, a, b) for a in range(14, days - 27) for b in range(a + 14, days - 13))]
        costs = [_cost(x, d) for d in divisions]
        cheapest = [d for d, c in zip(divisions, costs) if c <= min(costs) + 1e-6]
        assert tuple(divide_days(trips)) == min(cheapest, key=lambda d: (len(d), d))


def test_weekly_pattern_is_no_shift():
    assert divide_days(np.tile(WEEK, 12)) == [0]
    assert divide_days(np.concatenate([np.tile(WEEK, 5), np.tile(WEEK * 2, 7)])) == [0, 35]
    assert divide_days(np.zeros(90, int)) == [0] and divide_days(np.arange(5)) == [0]


def test_spans_of_zones(spark):
    first = dt.date(2025, 1, 1)
    rows = [
        (zone, dt.datetime(2025, 1, 1, 9) + dt.timedelta(day))
        for zone in (4, 5, None)
        for day in range(-1, 43)
        for _ in range(20 if zone == 4 and day >= 21 else 5)
    ]
    trips = spark.createDataFrame(rows, "PULocationID long, tpep_pickup_datetime timestamp_ntz")
    found = demand_shifts(trips, first, first + dt.timedelta(41)).orderBy("location_id", "span_start").collect()
    shift = first + dt.timedelta(21)
    last = first + dt.timedelta(41)
    assert list(map(tuple, found)) == [
        (4, first, shift - dt.timedelta(1), 105, 5.0),
        (4, shift, last, 420, 20.0),
        (5, first, last, 210, 5.0),
    ]
