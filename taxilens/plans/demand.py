"""Dates on which the daily demand of a pickup zone moved to another level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 14
# What a further span must save to be worth it.
SPAN_COST = 40.0
_TOLERANCE = 1e-6


def divide_days(trips: np.ndarray, least_days: int = LEAST_DAYS, span_cost: float = SPAN_COST) -> list[int]:
    """Where spans of equal demand start, given the trips of consecutive days.

    Counts are taken as ``2 * sqrt(trips)``, which varies alike at every level.
    A span costs ``span_cost`` and the squared distances of its days to the
    mean of their weekday within the span.  The cheapest division holds; of
    equal ones, that with the fewest spans and then the earliest starts.
    """
    x, days = 2 * np.sqrt(trips.astype(float)), len(trips)
    weekday = np.arange(days) % 7 == np.arange(7)[:, None]

    def between(values: np.ndarray) -> np.ndarray:
        upto = np.concatenate([np.zeros((len(values), 1)), np.cumsum(values, axis=1)], axis=1)
        return upto[:, None, :] - upto[:, :, None]

    cost = span_cost + between((x * x)[None])[0] - (between(weekday * x) ** 2 / np.maximum(between(weekday), 1)).sum(0)
    start, end = np.indices(cost.shape)
    cost[end - start < min(least_days, days)] = np.inf
    # rest[k][i]: least cost of the days from i on in k spans.
    rest = [np.where(np.arange(days + 1) == days, 0.0, np.inf)]
    for _ in range(max(1, days // least_days)):
        rest.append((cost + rest[-1]).min(axis=1))
    budget = min(r[0] for r in rest) + _TOLERANCE
    spans = next(k for k, r in enumerate(rest) if r[0] <= budget)
    starts = [0]
    for left in range(spans - 1, 0, -1):
        following = cost[starts[-1]] + rest[left]
        starts.append(int(np.argmax(following <= budget)))
        budget -= cost[starts[-2], starts[-1]]
    return starts


def demand_shifts(trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Spans of equal demand per pickup zone, from ``first`` to ``last``.

    ``trips`` has ``PULocationID`` and ``tpep_pickup_datetime``.  Trips are
    counted per zone and date before they are gathered, so a zone is one row
    per date however many trips it has.  Returns ``location_id``,
    ``span_start``, ``span_end``, ``trips`` and ``mean_daily_trips``.
    """
    days = (last - first).days + 1
    day = F.date_diff(F.to_date("tpep_pickup_datetime"), F.lit(first))
    daily = (
        trips.select(F.col("PULocationID").alias("location_id"), day.alias("day"))
        .where(F.col("location_id").isNotNull() & F.col("day").between(0, days - 1))
        .groupBy("location_id", "day")
        .agg(F.count("*").alias("trips"))
    )

    def spans(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        counts[zone["day"]] = zone["trips"]
        starts = divide_days(counts)
        ends = [*starts[1:], days]
        total = [int(counts[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {
                "location_id": zone["location_id"].iloc[0],
                "span_start": [first + dt.timedelta(a) for a in starts],
                "span_end": [first + dt.timedelta(b - 1) for b in ends],
                "trips": total,
                "mean_daily_trips": [n / (b - a) for n, a, b in zip(total, starts, ends)],
            }
        )

    return daily.groupBy("location_id").applyInPandas(
        spans, "location_id long, span_start date, span_end date, trips long, mean_daily_trips double"
    )
