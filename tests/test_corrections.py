"""Corrections of stored trips against a matching that takes pairs one after another."""

from __future__ import annotations

import datetime as dt
import random

from taxilens.plans.corrections import SAME_TRIP, corrected_trips

COLUMNS = (*SAME_TRIP, "fare_amount", "total_amount", "tip_amount", "extra", "payment_type")
SCHEMA = (
    "VendorID long, tpep_pickup_datetime timestamp_ntz, PULocationID long, DOLocationID long, fare_amount double, "
    "total_amount double, tip_amount double, extra double, payment_type long"
)


def _expected(stored: list[tuple], delivery: list[tuple]) -> list[tuple]:
    def order(row: tuple) -> tuple:
        return tuple((value is not None, value or 0) if not isinstance(value, dt.datetime) else (True, value) for value in row)

    old, new = set(stored), set(delivery) - set(stored)
    pairs = [(sum(a != b for a, b in zip(o, n)), order(o), order(n), o, n) for o in old for n in new if o[:4] == n[:4]]
    found = []
    for changed, _, _, o, n in sorted(p for p in pairs if p[0] <= 3):
        if o in old and n in new:
            old.remove(o)
            new.remove(n)
            found.append((*n, changed, o[4], o[5]))
    return found


def test_each_record_is_in_one_pair(spark):
    pick = random.Random(3)

    def rows(n: int) -> list[tuple]:
        moments = [dt.datetime(2025, 1, 1, 8, 0, s) for s in range(4)]
        return [
            (pick.choice([1, None]), pick.choice(moments), pick.choice([5, None]), 7, *pick.choices([1.0, 2.0, 3.0, None], k=4), pick.choice([1, 2]))
            for _ in range(n)
        ]

    stored, delivery = rows(150), rows(60)
    delivery += stored[:10]
    found = corrected_trips(spark.createDataFrame(stored, SCHEMA).repartition(3), spark.createDataFrame(delivery, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_expected(stored, delivery), key=str)
    assert found.columns == [*COLUMNS, "changed_columns", "old_fare_amount", "old_total_amount"]


def test_resent_records_correct_nothing(spark):
    stored = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), 5, 7, 1.0, 2.0, None, 0.0, 1)], SCHEMA)
    assert corrected_trips(stored, stored).isEmpty() and corrected_trips(stored, stored.limit(0)).isEmpty()
