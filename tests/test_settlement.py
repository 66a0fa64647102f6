"""Refunds settled against a matching that takes charges one after another."""

from __future__ import annotations

import random
from collections import Counter

from taxilens.plans.settlement import AMOUNTS, COPIES_AT_ONCE, settle_refunds

SCHEMA = "VendorID long, taxi_type string, " + ", ".join(f"{c} double" for c in AMOUNTS)
TOTAL = 2 + AMOUNTS.index("total_amount")


def _trip(vendor: int | None, fleet: str, fare: float | None, total: float | None, toll: float | None = 0.0) -> tuple:
    amounts = dict.fromkeys(AMOUNTS, 0.0) | {"fare_amount": fare, "total_amount": total, "tolls_amount": toll}
    return (vendor, fleet, *amounts.values())


def _refund(trip: tuple) -> tuple:
    return (*trip[:2], *(None if a is None else 0.0 - a for a in trip[2:]))


def _expected(rows: list[tuple]) -> Counter:
    left = Counter(row for row in rows if row[TOTAL] is None or row[TOTAL] >= 0)
    out: Counter = Counter()
    for row in rows:
        if row[TOTAL] is not None and row[TOTAL] < 0:
            charge = _refund(row)
            if left[charge]:
                left[charge] -= 1
            else:
                out[(*row, True)] += 1
    return out + Counter({(*row, False): n for row, n in left.items()})


def test_every_refund_cancels_one_charge(spark):
    pick = random.Random(4)
    kinds = [_trip(v, f, fare, total, toll) for v in (1, None) for f in ("yellow", "green") for fare, total in ((5.0, 6.0), (None, 6.0), (5.0, None), (5.0, 0.0)) for toll in (0.0, None)]
    rows = pick.choices([*kinds, *map(_refund, kinds)], k=400)
    rows += [_trip(2, "green", 1.0, 1.0)] * 3 + [_refund(_trip(2, "green", 1.0, 1.0))]
    rows += [_refund(_trip(3, "green", 1.0, 1.0))] * 3 + [_trip(3, "green", 1.0, 1.0)]
    # One amount keeps its sign, so this isn't a refund of that charge.
    rows += [_trip(4, "green", 1.0, 1.0, 2.0), _trip(4, "green", -1.0, -1.0, 2.0)]
    found = settle_refunds(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert Counter(map(tuple, found.collect())) == _expected(rows)


def test_a_record_may_repeat_any_number_of_times(spark):
    trip = spark.createDataFrame([_trip(1, "yellow", 5.0, 6.0)], SCHEMA)
    refund = spark.createDataFrame([_refund(_trip(1, "yellow", 5.0, 6.0))], SCHEMA)
    many = 2 * COPIES_AT_ONCE + 1
    rows = trip.crossJoin(spark.range(many + 5)).drop("id").unionByName(refund.crossJoin(spark.range(5)).drop("id"))
    assert [(r["unmatched_refund"], r["count"]) for r in settle_refunds(rows).groupBy("unmatched_refund").count().collect()] == [(False, many)]
    assert settle_refunds(trip.limit(0)).isEmpty()


def test_no_negative_zero_is_left(spark):
    row = dict.fromkeys(AMOUNTS, -0.0)
    trips = [{**row, "total_amount": total} for total in (None, 0.0, 5.0, -7.0)]
    schema = ", ".join(f"{c} double" for c in AMOUNTS)
    found = settle_refunds(spark.createDataFrame([tuple(t[c] for c in AMOUNTS) for t in trips], schema)).collect()
    assert len(found) == 4
    assert not any(str(r[c]) == "-0.0" for r in found for c in AMOUNTS)
