"""Streaming jobs: final results equal the batch results, restarts add nothing."""

from __future__ import annotations

import os
import shutil

from taxilens.config import GREEN, YELLOW
from taxilens.plans import jobs
from taxilens.streaming import pipelines as streaming
from taxilens.sources.feeds import TripData
from tests.support import data_dir, spark_rows


def _landing(scratch: str, name: str) -> str:
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    return folder


def _copy(src_folder: str, table: str, dest: str, new_name: str) -> None:
    shutil.copyfile(os.path.join(src_folder, f"{table}.parquet"), os.path.join(dest, new_name))


def test_enrich_stream_restart(spark, scratch):
    source = data_dir("sf0.001")
    landing = _landing(scratch, "landing_enrich")
    out, ckpt = os.path.join(scratch, "enrich_out"), os.path.join(scratch, "enrich_ckpt")
    zones = TripData(spark, source).zones
    _copy(source, "yellow_trips", landing, "yellow_1.parquet")
    _copy(source, "green_trips", landing, "green_1.parquet")

    def run():
        feeds = {
            YELLOW: streaming.feed_stream(spark, landing, "yellow_*.parquet"),
            GREEN: streaming.feed_stream(spark, landing, "green_*.parquet"),
        }
        return streaming.stream_enrich_trips(spark, feeds, zones, out, ckpt)

    first = run().count()
    assert first == jobs.enriched_trips_table(spark, source).count()
    assert run().count() == first
    _copy(data_dir("odd"), "yellow_late", landing, "yellow_2.parquet")
    assert run().count() > first


def test_dedup_stream_restart(spark, scratch):
    source = data_dir("odd")
    landing = _landing(scratch, "landing_dedup")
    out, ckpt = os.path.join(scratch, "dedup_out"), os.path.join(scratch, "dedup_ckpt")
    _copy(source, "yellow_trips", landing, "a.parquet")

    def run():
        return streaming.stream_dedup_trips(spark, [streaming.feed_stream(spark, landing, "*.parquet")], out, ckpt)

    run()
    _copy(source, "yellow_late", landing, "b.parquet")
    _copy(source, "yellow_trips", landing, "c.parquet")
    final = run()
    data = TripData(spark, source)
    expected = data.yellow.unionByName(data.yellow_late).distinct()
    assert spark_rows(final)[1] == spark_rows(expected)[1]


def test_zone_counts_stream_matches_batch(spark):
    folder = data_dir("sf0.001")
    got = spark_rows(jobs.stream_zone_counts(spark, folder))[1]
    again = spark_rows(jobs.stream_zone_counts(spark, folder))[1]
    assert got == again
    assert sum(r[2] for r in got) == jobs.enriched_trips_table(spark, folder).count()


def test_windowed_and_side_output(spark):
    folder = data_dir("sf0.001")
    windows = jobs.stream_windowed_trip_counts(spark, folder)
    assert set(windows.columns) == {"tpep_pickup_zone", "window_start", "window_end", "trips", "revenue"}
    split = jobs.stream_late_trip_side_output(spark, folder)
    assert split.count() == jobs.enriched_trips_table(spark, folder).count()


def test_late_rows_dropped_and_diverted(spark, scratch):
    # Made-up arrivals: a first file of trips on one evening, then a second
    # file holding one trip from that evening's start (late) and one new trip.
    import datetime as dt

    from pyspark.sql import functions as F

    from taxilens.sources.feeds import FEED_SCHEMA

    landing = _landing(scratch, "landing_late")
    zones = TripData(spark, data_dir("sf0.001")).zones
    base = dt.datetime(2025, 2, 3, 18, 0)

    def trips(starts):
        rows = [(2, s, s + dt.timedelta(minutes=12), 2.5, 14.0, 19.0, 161, 236) for s in starts]
        df = spark.createDataFrame(
            rows,
            "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
            "trip_distance double, fare_amount double, total_amount double, PULocationID long, DOLocationID long",
        )
        return df.select(
            *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA]
        )

    first = [base + dt.timedelta(minutes=10 * i) for i in range(19)]
    trips(first).coalesce(1).write.parquet(os.path.join(landing, "yellow_a"))
    late_and_new = [base + dt.timedelta(minutes=1), base + dt.timedelta(hours=4)]

    def feeds():
        return {YELLOW: streaming.feed_stream(spark, os.path.join(landing, "yellow_*"), "*.parquet")}

    windows_out, windows_ckpt = os.path.join(scratch, "win_out"), os.path.join(scratch, "win_ckpt")
    split_root, split_ckpt = os.path.join(scratch, "split_out"), os.path.join(scratch, "split_ckpt")
    streaming.stream_windowed_trip_counts(spark, feeds(), zones, windows_out, windows_ckpt, delay="1 hour")
    streaming.stream_late_trip_side_output(spark, feeds(), zones, split_root, split_ckpt, delay_seconds=3600)
    trips(late_and_new).coalesce(1).write.parquet(os.path.join(landing, "yellow_b"))
    windows = streaming.stream_windowed_trip_counts(spark, feeds(), zones, windows_out, windows_ckpt, delay="1 hour")
    split = streaming.stream_late_trip_side_output(spark, feeds(), zones, split_root, split_ckpt, delay_seconds=3600)

    # The 18:00 window was closed by the first file's watermark (21:00 - 1h):
    # it holds only the first file's trips; the late trip never reaches it.
    first_window = windows.where(F.col("window_start") == base).collect()
    assert [r["trips"] for r in first_window] == [2]
    late = split.where("late").select("tpep_pickup_datetime").collect()
    assert [r[0] for r in late] == [base + dt.timedelta(minutes=1)]
    assert split.where(~F.col("late")).count() == len(first) + 1


def test_side_output_holds_no_batch_in_memory(spark, scratch, monkeypatch):
    import datetime as dt

    def refuse(*_):
        raise AssertionError("a batch was kept")

    start = dt.datetime(2025, 2, 3, 18, 0)
    root = os.path.join(scratch, "split_batches")
    split = streaming._side_output_batches(f"{root}/on_time", f"{root}/late", f"{root}/marks", 3600)
    batches = [[start, None], [start - dt.timedelta(hours=2), start + dt.timedelta(hours=1)], [start - dt.timedelta(hours=3)]]
    frames = [spark.createDataFrame([(t,) for t in batch], "tpep_pickup_datetime timestamp_ntz") for batch in batches]
    monkeypatch.setattr(type(frames[0]), "persist", refuse)
    for number, frame in enumerate(frames):
        split(frame, number)
    late = spark.read.parquet(f"{root}/late")
    assert sorted(r[0] for r in late.select("tpep_pickup_datetime").collect()) == [batches[2][0], batches[1][0]]
    assert spark.read.parquet(f"{root}/on_time").count() == 3
    marks = spark.read.parquet(f"{root}/marks").orderBy("batch_id").collect()
    assert [r["watermark"] for r in marks] == [start - dt.timedelta(hours=1), start, start]
