"""Column functions, the checked broadcast and the table sinks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from taxilens.functions import (
    count_where,
    duration_minutes,
    flag,
    pickup_hour,
    pickup_month,
    share_where,
    week_start,
    weekday_name,
)
from taxilens.operators.prepare import join_zone, zone_names
from taxilens.sinks.tables import create_namespace, overwrite_table

T = dt.datetime


def test_time_functions(spark):
    rows = spark.createDataFrame(
        [
            (T(2025, 1, 6, 11, 0, 0, 900000), T(2025, 1, 6, 11, 1, 0, 100000)),
            (T(2025, 3, 9, 1, 55), T(2025, 3, 9, 3, 5)),
            (T(2025, 1, 5, 23, 59), T(2025, 1, 5, 23, 50)),
            (T(2025, 1, 1, 0, 0), None),
        ],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    got = rows.select(
        duration_minutes().alias("d"),
        pickup_hour().alias("h"),
        weekday_name(pattern="E").alias("short"),
        weekday_name(pattern="EEEE").alias("full"),
        pickup_month().alias("m"),
        week_start().alias("w"),
    ).collect()
    # Whole seconds are compared: 11:00:00.9 -> 11:01:00.1 counts as 60 s.
    assert got[0]["d"] == 1.0 and got[0]["short"] == "Mon" and got[0]["full"] == "Monday"
    # Wall-clock arithmetic: no daylight-saving shift for timestamps without zone.
    assert got[1]["d"] == 70.0 and got[1]["h"] == 1
    assert got[2]["d"] == -9.0 and got[2]["short"] == "Sun" and got[2]["w"] == dt.date(2024, 12, 30)
    assert got[3]["d"] is None and got[3]["m"] == "2025-01" and got[3]["w"] == dt.date(2024, 12, 30)


def test_flags_and_shares_count_nulls_as_trips(spark):
    df = spark.createDataFrame([(40.0,), (None,), (10.0,), (30.0,)], "total_amount double")
    row = df.agg(
        count_where(F.col("total_amount") > 30).alias("n"),
        share_where(F.col("total_amount") > 30).alias("share"),
        F.sum(flag(F.col("total_amount") > 30)).alias("flags"),
    ).first()
    assert (row["n"], row["share"], row["flags"]) == (1, 0.25, 1)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_zone_join_follows_the_size_threshold(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trips = spark.range(1000).select(F.col("id").alias("PULocationID"))
        zones = spark.range(50).select(F.col("id").alias("LocationID"), F.concat(F.lit("Z"), F.col("id")).alias("Zone"))
        joined = join_zone(trips, zone_names(zones), "PULocationID", "zone")
        assert "SortMergeJoin" in _plan(joined)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        joined = join_zone(trips, zone_names(zones), "PULocationID", "zone")
        assert "BroadcastHashJoin" in _plan(joined)
        assert joined.where(F.col("zone").isNotNull()).count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_namespace_and_overwrite(spark, scratch):
    location = os.path.join(scratch, "ns")
    create_namespace(spark, "sink_ns", location)
    create_namespace(spark, "sink_ns", location)
    overwrite_table(spark.range(5), "sink_ns.t", os.path.join(location, "t"))
    overwrite_table(spark.range(3), "sink_ns.t", os.path.join(location, "t"))
    assert sorted(r[0] for r in spark.table("sink_ns.t").collect()) == [0, 1, 2]
