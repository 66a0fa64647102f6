"""Physical plans: pushed filters, broadcast lookups, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import os

from taxilens.plans import jobs
from taxilens.sources.feeds import FEED_SCHEMA
from tests.support import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_enriched_trips_plan(spark, scratch):
    # Write the feeds as plain Parquet trees so the scan shows what it pushes.
    source = data_dir("sf0.001")
    for table in ("yellow_trips", "green_trips", "taxi_zones", "yellow_late"):
        spark.read.parquet(os.path.join(source, f"{table}.parquet")).write.parquet(
            os.path.join(scratch, "plan_feeds", f"{table}.parquet")
        )
    df = jobs.enriched_trips_table(spark, os.path.join(scratch, "plan_feeds"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    feed_scans = [line for line in pushed if "trip_distance" in line]
    assert len(feed_scans) == 2
    for line in feed_scans:
        assert "GreaterThanOrEqual(trip_distance,0.1)" in line and "GreaterThanOrEqual(fare_amount,2.0)" in line
    assert "Exchange hashpartitioning" not in plan
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan


def test_report_prunes_columns(spark):
    plan = _plan(jobs.weekday_summary(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "fare_amount" in line]
    assert schemas and all("congestion_surcharge" not in line for line in schemas)
    assert "HashAggregate" in plan


def test_feed_schema_declared_matches_data(spark):
    yellow = spark.read.parquet(os.path.join(data_dir("sf0.001"), "yellow_trips.parquet"))
    assert yellow.schema == FEED_SCHEMA
