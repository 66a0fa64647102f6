"""Invariants that hold for any input: totals, shares, joins, partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilens.config import FILE_PROFILE
from taxilens.plans import jobs, reports
from taxilens.plans.datasets import enriched_trips
from taxilens.sources.feeds import TripData
from tests.support import data_dir, same_value, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def trips(request, spark):
    folder = data_dir(request.param)
    enriched = jobs.enriched_trips_table(spark, folder).cache()
    yield folder, enriched
    enriched.unpersist()


def test_report_totals_equal_trip_count(spark, trips):
    folder, enriched = trips
    n = enriched.count()
    assert reports.zone_summary(enriched).agg(F.sum("total_trips")).first()[0] == n
    assert reports.weekday_summary(enriched).agg(F.sum("total_trips_per_day")).first()[0] == n
    assert reports.zone_pair_flows(enriched).agg(F.sum("trips")).first()[0] == n
    rollup = reports.zone_weekday_rollup(enriched).groupBy("level").agg(F.sum("trips").alias("t")).collect()
    assert {r["level"]: r["t"] for r in rollup} == {"zone_day": n, "zone": n, "all": n}
    pivot = reports.zone_weekday_pivot(enriched)
    days = sum(F.col(c) for c in pivot.columns if c.startswith("trips_"))
    assert pivot.agg(F.sum(days)).first()[0] == n


def test_fleet_shares_sum_to_one(trips):
    _, enriched = trips
    for row in reports.zone_summary(enriched).collect():
        assert abs(row["yellow_share"] + row["green_share"] - 1.0) < 1e-12
    for row in reports.payment_mix_by_zone(enriched).collect():
        assert abs(row["card_share"] + row["cash_share"] + row["other_share"] - 1.0) < 1e-12


def test_join_preserves_rows_with_unique_keys(spark, trips):
    folder, _ = trips
    data = TripData(spark, folder)
    unique_zones = data.zones.dropDuplicates(["LocationID"])
    valid = jobs.enriched_trips_table(spark, folder).count()
    kept = enriched_trips(data.feeds(), unique_zones).count()
    raw_valid = jobs.quarantine_invalid_trips(spark, folder).count()
    total = data.yellow.count() + data.green.count()
    assert kept == total - raw_valid
    assert valid >= kept


def test_repartitioning_changes_no_result(trips):
    _, enriched = trips
    a = spark_rows(reports.zone_summary(enriched))[1]
    b = spark_rows(reports.zone_summary(enriched.repartition(7, "pickup_hour")))[1]
    assert len(a) == len(b) and all(same_value(x, y, 1e-9) for x, y in zip(a, b))


def test_profiles_agree(spark, trips):
    folder, enriched = trips
    data = TripData(spark, folder)
    file_rows = enriched_trips(data.feeds(), data.zones, FILE_PROFILE)
    assert file_rows.count() == enriched.count()
    assert file_rows.where(F.col("trip_duration_min") != F.col("duration_min")).count() == 0
