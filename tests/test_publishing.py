"""Publishing and incremental jobs: outputs, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from taxilens.config import FEED_COLUMNS, TABLE_PROFILE
from taxilens.plans import incremental, jobs, pipelines
from taxilens.plans.datasets import enriched_trips
from taxilens.sinks.files import list_subfolders
from taxilens.sources.feeds import TripData
from tests.support import data_dir, same_value, spark_rows


def _rows(df):
    return spark_rows(df)[1]


def test_publish_trip_tables_rerun_in_new_namespace_state(spark, scratch):
    folder = data_dir("sf0.001")
    data = TripData(spark, folder)
    roots = {"yellow": data.path("yellow_trips"), "green": data.path("green_trips")}
    location = os.path.join(scratch, "publish_tables")
    first = {r[0]: r[1] for r in pipelines.publish_trip_tables(spark, roots, data.path("taxi_zones"), "pt", location).collect()}
    assert first["raw_trips"] == jobs.enriched_trips_table(spark, folder).count()
    assert first["zone_days_summary"] <= 7
    spark.sql("DROP TABLE pt.raw_trips")
    second = {r[0]: r[1] for r in pipelines.publish_trip_tables(spark, roots, data.path("taxi_zones"), "pt", location).collect()}
    assert first == second
    assert spark.table("pt.zone_summary").agg(F.sum("total_trips")).first()[0] == first["raw_trips"]
    for table, direct in (("zone_summary", jobs.zone_summary), ("zone_days_summary", jobs.weekday_summary)):
        stored = spark.table(f"pt.{table}")
        expected = direct(spark, folder)
        assert stored.columns == expected.columns
        a, b = _rows(stored), _rows(expected)
        assert len(a) == len(b) and all(same_value(x, y, 1e-9) for x, y in zip(a, b))


def test_publish_dated_reports(spark, scratch):
    folder = data_dir("sf0.001")
    data = TripData(spark, folder)
    roots = {"yellow": data.path("yellow_trips"), "green": data.path("green_trips")}
    out = os.path.join(scratch, "dated")
    day1, day2 = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    for day in (day1, day1, day2):
        result = pipelines.publish_dated_reports(spark, roots, data.path("taxi_zones"), out, run_date=day)
    counts = {(r[0], r[1]): r[2] for r in result.collect()}
    assert set(counts) == {("zone_statistic", day2), ("zone_days_statstic", day2)}
    assert list_subfolders(spark, os.path.join(out, "zone_statistic")) == ["2025-05-01", "2025-05-02"]
    for report in ("zone_statistic", "zone_days_statstic"):
        for day in (day1, day2):
            written = os.path.join(out, report, day.isoformat(), f"{report}.parquet")
            parts = [p for p in os.listdir(written) if p.startswith("part-")]
            assert len(parts) == 1
    direct = jobs.zone_statistics(spark, folder)
    stored = spark.read.parquet(os.path.join(out, "zone_statistic", "2025-05-02", "zone_statistic.parquet"))
    a, b = _rows(direct.select(stored.columns)), _rows(stored)
    assert len(a) == len(b) and all(same_value(x, y, 1e-9) for x, y in zip(a, b))


def test_merge_late_delivery_is_idempotent(spark, scratch):
    data = TripData(spark, data_dir("odd"))
    root = os.path.join(scratch, "stored_yellow")
    first = incremental.merge_late_delivery(spark, root, data.yellow_late, "late1", initial=data.yellow)
    n_first = first.count()
    again = incremental.merge_late_delivery(spark, root, data.yellow_late, "late1", initial=data.yellow)
    assert again.count() == n_first
    expected = data.yellow.count() + data.yellow_late.select(*FEED_COLUMNS).subtract(data.yellow).count()
    assert n_first == expected
    same_again = incremental.merge_late_delivery(spark, root, data.yellow_late, "late2")
    assert same_again.count() == n_first


def test_incremental_append_restart(spark, scratch):
    data = TripData(spark, data_dir("odd"))
    table = os.path.join(scratch, "trips_inc")
    yellow = os.path.join(scratch, "yellow_inc")
    incremental.publish_trips_load(spark, table, data.feeds(), data.zones)
    incremental.write_load(data.yellow, yellow, "initial")
    # A stop after the delivery's rows were merged into the stored feed but
    # before the trip table and the ledger were written.
    others = incremental.read_loads(spark, yellow, exclude="d1", months=incremental.delivery_months(data.yellow_late))
    incremental.write_load(incremental.new_delivery_rows(data.yellow_late, others), yellow, "d1")
    result = incremental.incremental_enriched_append(spark, table, yellow, data.yellow_late, "d1", data.zones)
    n = result.count()
    merged = {"yellow": data.yellow.unionByName(data.yellow_late.subtract(data.yellow)), "green": data.green}
    assert n == enriched_trips(merged, data.zones, TABLE_PROFILE).count()
    rerun = incremental.incremental_enriched_append(spark, table, yellow, data.yellow_late, "d1", data.zones)
    assert rerun.count() == n
    ledger = incremental.loaded_deliveries(spark, table).collect()
    assert [r["delivery_id"] for r in ledger] == ["d1"]


def test_monthly_partitions_rewrite_one_month(spark, scratch):
    folder = data_dir("sf0.001")
    trips = jobs.enriched_trips_table(spark, folder)
    root = os.path.join(scratch, "monthly")
    full = {r[0]: r[1] for r in incremental.monthly_partitioned_trips(spark, trips, root).collect()}
    assert sum(full.values()) == trips.count()
    assert "2025-01" in full and len(full) > 3
    fewer = trips.where(F.col("pickup_hour") < 12)
    partial = {r[0]: r[1] for r in incremental.monthly_partitioned_trips(spark, fewer, root, ["2025-01"]).collect()}
    for month, n in full.items():
        if month != "2025-01":
            assert partial[month] == n
    assert partial["2025-01"] == fewer.where(F.date_format("tpep_pickup_datetime", "yyyy-MM") == "2025-01").count()
    none_left = trips.where(F.date_format("tpep_pickup_datetime", "yyyy-MM") != "2025-01")
    emptied = {r[0]: r[1] for r in incremental.monthly_partitioned_trips(spark, none_left, root, ["2025-01"]).collect()}
    assert emptied == {month: n for month, n in full.items() if month != "2025-01"}


def test_upsert_of_ids_that_are_no_numbers(spark, scratch):
    root = os.path.join(scratch, "dim-malformed")
    rows = [("1", "b", "z", "s"), ("x", "b", "y", "s"), (None, "b", "y", "s")]
    delivery = spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")
    for _ in range(3):
        found = incremental.zone_dimension_upsert(spark, root, delivery)
    assert sorted(row["LocationID"] or 0 for row in found.collect()) == [0, 1]


def test_zone_dimension_upsert(spark, scratch):
    zones = TripData(spark, data_dir("odd")).zones
    root = os.path.join(scratch, "dimension")
    first = incremental.zone_dimension_upsert(spark, root, zones)
    assert first.count() == zones.select("LocationID").distinct().count()
    twice = incremental.zone_dimension_upsert(spark, root, zones)
    assert _rows(twice) == _rows(first)
    assert len(list_subfolders(spark, root)) == 1
    # A made-up second delivery: one renamed zone and one new id.
    change = spark.createDataFrame([(1, "B", "Renamed", "Core Zone"), (9999, "B", "New", "Core Zone")], zones.schema)
    after = {r["LocationID"]: r["Zone"] for r in incremental.zone_dimension_upsert(spark, root, change).collect()}
    assert after[1] == "Renamed" and after[9999] == "New"
    assert len(after) == first.count() + 1


def test_quarantine_tables(spark, scratch):
    from taxilens.operators.prepare import union_feeds
    from taxilens.plans import checks

    unified = union_feeds(TripData(spark, data_dir("odd")).feeds())
    valid, rejected = checks.write_quarantine(spark, unified, os.path.join(scratch, "quarantine"))
    assert valid.count() + rejected.count() == unified.count()
    assert rejected.where(F.size("reject_reasons") == 0).count() == 0
    expected_valid = unified.count() - rejected.count()
    assert valid.count() == expected_valid
    assert "reject_reasons" not in valid.columns and "duration_min" in valid.columns


def test_jobs_keep_every_delivery_and_notice_changed_feeds(spark, scratch):
    folder = os.path.join(scratch, "deliveries")
    source = data_dir("sf0.001")
    for table in ("yellow_trips", "green_trips", "taxi_zones"):
        spark.read.parquet(f"{source}/{table}.parquet").coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    late = spark.read.parquet(f"{source}/yellow_late.parquet")
    counts = []
    for part in (0, 1, 1):
        some = late.where(F.pmod(F.xxhash64("tpep_pickup_datetime"), F.lit(2)) == part)
        some.coalesce(1).write.mode("overwrite").parquet(f"{folder}/yellow_late.parquet")
        counts.append((jobs.merge_late_deliveries(spark, folder).count(), jobs.incremental_enriched_append(spark, folder).count()))
    whole = jobs.merge_late_deliveries(spark, source).count(), jobs.incremental_enriched_append(spark, source).count()
    assert counts[0] < counts[1] == counts[2] == whole
    assert jobs.preview_rows(spark, folder).count() == 10
