"""Approximate aggregates and samples stay within their stated error bounds.

Each estimate is checked against the exact answer computed by DuckDB over
the same tables.
"""

from __future__ import annotations

import math

import pytest

from taxilens.plans import jobs
from taxilens.plans.sql import with_trip_relations
from tests.support import data_dir, duckdb_result

SCALES = ["sf0.01", "odd"]


def _exact(sql: str, folder: str) -> dict:
    return {r[0]: r[1:] for r in duckdb_result(with_trip_relations(sql), folder).rows}


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_dropoffs(spark, scale):
    folder = data_dir(scale)
    exact = _exact(
        "SELECT tpep_pickup_zone, count(DISTINCT DOLocationID) FROM enriched_table GROUP BY 1", folder
    )
    got = {r[0]: r[1] for r in jobs.approx_distinct_dropoffs(spark, folder).collect()}
    assert set(got) == set(exact)
    for zone, (n,) in exact.items():
        assert abs(got[zone] - n) <= math.ceil(0.05 * n), (zone, got[zone], n)


def _rank_ok(values: list[float], estimate: float, p: float, tol: float = 0.01) -> bool:
    """Whether ``estimate`` is a value whose rank fraction is within tol of p, or a neighbour.

    In a small group no rank may fall within the tolerance; the rank nearest
    to ``p`` then counts as the target position.
    """
    values = sorted(values)
    n = len(values)
    ok = {r - 1 for r in range(1, n + 1) if abs(r / n - p) <= tol}
    ok.add(min(range(n), key=lambda i: abs((i + 1) / n - p)))
    allowed = set()
    for i in ok:
        allowed.update({max(i - 1, 0), i, min(i + 1, n - 1)})
    return any(values[i] == estimate for i in allowed)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_fare_quantiles(spark, scale):
    folder = data_dir(scale)
    rows = duckdb_result(
        with_trip_relations("SELECT tpep_pickup_zone, list(fare_amount) FROM enriched_table GROUP BY 1"), folder
    ).rows
    values = {zone: [v for v in fares if v is not None] for zone, fares in rows}
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_fare_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for zone, fares in values.items():
        median, p90 = got[zone]
        if not fares:
            assert median is None and p90 is None
            continue
        assert _rank_ok(fares, median, 0.5), zone
        assert _rank_ok(fares, p90, 0.9), zone


@pytest.mark.parametrize("scale", SCALES)
def test_approx_duration_percentiles(spark, scale):
    folder = data_dir(scale)
    rows = duckdb_result(
        with_trip_relations("SELECT pickup_hour, count(*), list(duration_min) FROM enriched_table GROUP BY 1"), folder
    ).rows
    got = {r[0]: r[1:] for r in jobs.approx_duration_percentiles_by_hour(spark, folder).collect()}
    assert set(got) == {r[0] for r in rows}
    for hour, trips, durations in rows:
        g_trips, median, p95 = got[hour]
        assert g_trips == trips
        assert _rank_ok(durations, median, 0.5) and _rank_ok(durations, p95, 0.95), hour


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_pickup_ids(spark, scale):
    folder = data_dir(scale)
    counts = _exact("SELECT PULocationID, count(*) FROM unified WHERE PULocationID IS NOT NULL GROUP BY 1", folder)
    total = duckdb_result(with_trip_relations("SELECT count(*) FROM unified"), folder).rows[0][0]
    ordered = sorted((c for (c,) in counts.values()), reverse=True)
    c10 = ordered[min(9, len(ordered) - 1)]
    got = {r[0]: r[1] for r in jobs.approx_top_pickup_ids(spark, folder).collect()}
    assert len(got) == min(10, len(counts))
    for loc, est in got.items():
        assert abs(est - counts[loc][0]) <= 0.001 * total
        assert counts[loc][0] >= c10 - 0.002 * total
    for loc, (c,) in counts.items():
        if c > c10 + 0.002 * total:
            assert loc in got


@pytest.mark.parametrize("scale", SCALES)
def test_sample_size_and_reproducible(spark, scale):
    folder = data_dir(scale)
    fleet = _exact("SELECT taxi_type, count(*) FROM enriched_table GROUP BY 1", folder)
    sample = jobs.sample_trips_by_fleet(spark, folder)
    got = {r[0]: r[1] for r in sample.groupBy("taxi_type").count().collect()}
    f = 0.01
    for label, (n,) in fleet.items():
        slack = 4 * math.sqrt(n * f * (1 - f)) + 1
        assert n * f - slack <= got.get(label, 0) <= n * f + slack
    again = jobs.sample_trips_by_fleet(spark, folder)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert sample.columns == jobs.enriched_trips_table(spark, folder).columns
    # Small splits stand for a cluster with more cores.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        split = jobs.sample_trips_by_fleet(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, split), key=str) == sorted(map(tuple, again.collect()), key=str)


def _sample_misses(spark, folder):
    exact = _exact("SELECT tpep_pickup_zone, count(*) FROM enriched_table GROUP BY 1", folder)
    got = {r[0]: r[1] for r in jobs.approx_zone_counts_from_sample(spark, folder).collect()}
    assert set(got) <= set(exact)
    f = 0.01
    misses = []
    for zone, (t,) in exact.items():
        bound = 4 * math.sqrt(t * (1 - f) / f) + 1 / f
        if abs(got.get(zone, 0.0) - t) > bound:
            misses.append((zone, t, got.get(zone)))
    return misses, len(exact)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_zone_counts_from_sample(spark, scale):
    misses, _ = _sample_misses(spark, data_dir(scale))
    assert misses == []


def test_zone_counts_from_sample_rare_misses(spark):
    # The per-zone bound holds with high probability, not always: a zone of
    # about 70 trips draws 5 or more sampled rows about once in a thousand
    # draws.  Over a few hundred small zones an occasional miss is expected,
    # so only their share is bounded here.
    misses, zones = _sample_misses(spark, data_dir("odd"))
    assert len(misses) <= max(1, zones // 100), misses
