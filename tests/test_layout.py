"""Statistics by day and the clustered trip table, against the trips they were made from."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from taxilens.config import TABLE_PROFILE, YELLOW
from taxilens.plans import clustered, jobs, range_statistics
from taxilens.plans.datasets import enriched_trips
from taxilens.plans.incremental import new_delivery_rows
from taxilens.sinks.releases import ReleaseStore
from taxilens.sources.feeds import TripData
from tests.support import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranges_of_dates(spark, scale):
    data = TripData(spark, data_dir(scale))
    late = enriched_trips({YELLOW: new_delivery_rows(data.yellow_late, data.yellow)}, data.zones, TABLE_PROFILE)
    trips = jobs.enriched_trips_table(spark, data_dir(scale)).withColumn("late", F.lit(False))
    trips = trips.unionByName(late.withColumn("late", F.lit(True)))
    columns = [F.to_date("tpep_pickup_datetime"), "late", "tpep_pickup_zone", "total_amount", "DOLocationID", "fare_amount"]
    exact = defaultdict(list)
    for date, is_late, zone, *values in trips.select(*columns).collect():
        for start, end in jobs.REPORTED_RANGES:
            if start <= date <= end:
                for after in (False, True)[is_late:]:
                    exact[start, end, after, zone].append(values)
    found = {tuple(row)[:4]: tuple(row)[4:] for row in jobs.date_range_zone_stats(spark, data_dir(scale)).collect()}
    assert found.keys() == exact.keys()
    for key, (n, revenue, dropoffs, median) in found.items():
        totals, zones, fares = zip(*exact[key])
        totals, distinct = [t for t in totals if t is not None], len({z for z in zones if z is not None})
        assert n == len(fares) and abs(dropoffs - distinct) <= math.ceil(distinct * 0.05)
        assert revenue == (pytest.approx(sum(totals)) if totals else None)
        assert sum(f < median for f in fares) <= 0.51 * n and sum(f > median for f in fares) <= 0.51 * n + 1


def test_a_load_rewrites_only_its_days(spark, scratch):
    store = ReleaseStore(spark, f"{scratch}/days")
    trip = "timestamp_ntz'2025-01-0{}' AS tpep_pickup_datetime, 'a' AS tpep_pickup_zone, 1.0D AS total_amount, 7L AS DOLocationID, 5.0D AS fare_amount"
    first = spark.sql(f"SELECT {trip.format(1)} UNION ALL SELECT {trip.format(2)}")
    range_statistics.add_trips(store, first, "first")
    for _ in range(2):
        release = range_statistics.add_trips(store, spark.sql(f"SELECT {trip.format(2)}"), "second")
    assert store.read(release, range_statistics.TABLE, "second").count() == 1
    days = range_statistics.read_statistics(store, release).orderBy("pickup_date").select("trips", "revenue").collect()
    assert list(map(tuple, days)) == [(1, 1.0), (2, 2.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clustered_table(spark, scratch, scale):
    trips = jobs.enriched_trips_table(spark, data_dir(scale))
    store = ReleaseStore(spark, f"{scratch}/clustered-{scale}")
    written = store.read(clustered.write_clustered(store, trips), clustered.TABLE)
    assert written.exceptAll(trips).isEmpty() and trips.exceptAll(written).isEmpty()
    sizes = [row["count"] for row in written.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) >= clustered.FILES and max(sizes) <= 2 * sum(sizes) / len(sizes)
    report = clustered.files_read(written).collect()
    for kind in ("zone", "week"):
        rows = [row for row in report if row["filter"] == kind]
        assert sum(row.trips for row in rows) == sum(sizes)
        share = sum(row.files_read / row.files - row.trips / sum(sizes) for row in rows) / len(rows)
        assert 0 <= share <= 0.3
