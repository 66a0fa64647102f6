"""Streaming trip pipelines.

Sinks are exactly once: the Parquet file sink commits each micro-batch in its
own metadata log, and ``foreachBatch`` sinks overwrite or write a folder
named by the batch id, so a batch replayed after a failure rewrites the same
output.  State (aggregates, seen records, windows) lives in the state store
under the checkpoint, sharded by key across the shuffle partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from taxilens.config import TABLE_PROFILE
from taxilens.operators.prepare import valid_trips
from taxilens.plans.datasets import enriched_trips
from taxilens.sinks.files import path_exists
from taxilens.sources.feeds import FEED_SCHEMA


def feed_stream(
    spark: SparkSession,
    path: str,
    pattern: str = "*.parquet",
    schema: StructType | None = None,
    max_files_per_trigger: int = 256,
) -> DataFrame:
    """Stream the Parquet files at ``path`` whose names match ``pattern``.

    ``path`` is one file or a folder, searched at every depth.

    A stream needs its schema up front.  Without ``schema`` it is read from
    the footers of the files already present (no rows are read), since
    fleets deliver the same columns with their own types; the union of the
    fleet streams then widens them as the batch union does.  An empty landing
    folder falls back to the declared feed schema.  Files are picked up in
    arrival order, each exactly once, at most ``max_files_per_trigger`` per
    micro-batch so a backlog is worked off in bounded batches.
    """
    if schema is None:
        try:
            schema = spark.read.option("pathGlobFilter", pattern).parquet(path).schema
        except AnalysisException:
            schema = FEED_SCHEMA
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, once: bool):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def stream_enrich_trips(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    zones: DataFrame,
    out_path: str,
    checkpoint: str,
    once: bool = True,
) -> DataFrame | StreamingQuery:
    """Enrich arriving trips (stream-static broadcast joins) and append them.

    Stateless per row, so nothing is held back: late rows are appended like
    any other.  With ``once`` (the default for every job here) the query
    processes what has arrived, stops, and the output table as committed is
    returned; otherwise the running ``StreamingQuery`` is returned.
    """
    trips = enriched_trips(feeds, zones, TABLE_PROFILE)
    query = _start(trips, checkpoint, once).format("parquet").outputMode("append").start(out_path)
    if not once:
        return query
    _run(query)
    return spark.read.parquet(out_path)


def _overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_zone_counts(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    zones: DataFrame,
    out_path: str,
    checkpoint: str,
    once: bool = True,
) -> DataFrame | StreamingQuery:
    """Running trips and revenue per pickup zone and fleet.

    A streaming aggregation in complete mode: the state holds one row per
    (zone, fleet), and every micro-batch replaces the published table with
    the current totals.
    """
    counts = (
        enriched_trips(feeds, zones, TABLE_PROFILE)
        .groupBy("tpep_pickup_zone", "taxi_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    query = _start(counts, checkpoint, once).outputMode("complete").foreachBatch(_overwrite_each_batch(out_path)).start()
    if not once:
        return query
    _run(query)
    return spark.read.parquet(out_path)


def stream_dedup_trips(
    spark: SparkSession,
    feeds: list[DataFrame],
    out_path: str,
    checkpoint: str,
    once: bool = True,
) -> DataFrame | StreamingQuery:
    """Pass feeds through a stream that drops every record seen before.

    Records are whole rows (nulls equal).  No watermark bounds the state, as a
    resent record may be arbitrarily old: the set of seen rows is sharded by
    row hash across state-store partitions (use the RocksDB provider for a
    large set).  The first copy of each row is emitted, once.
    """
    rows = feeds[0]
    for other in feeds[1:]:
        rows = rows.unionByName(other)
    distinct = rows.dropDuplicates()
    query = _start(distinct, checkpoint, once).format("parquet").outputMode("append").start(out_path)
    if not once:
        return query
    _run(query)
    return spark.read.parquet(out_path)


def stream_hourly_revenue(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    out_path: str,
    checkpoint: str,
    once: bool = True,
) -> DataFrame | StreamingQuery:
    """Trips, revenue and mean fare of valid trips per fleet and pickup hour.

    One-hour tumbling event-time windows, kept in state without a watermark
    so that no trip is dropped for lateness; the state grows with the number
    of (fleet, hour) pairs, not with trips.
    """
    windows = (
        valid_trips(feeds)
        .groupBy("taxi_type", F.window("tpep_pickup_datetime", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg("fare_amount").alias("avg_fare"),
        )
        .select(
            "taxi_type",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "trips",
            "revenue",
            "avg_fare",
        )
    )
    query = _start(windows, checkpoint, once).outputMode("complete").foreachBatch(_overwrite_each_batch(out_path)).start()
    if not once:
        return query
    _run(query)
    return spark.read.parquet(out_path)


def stream_windowed_trip_counts(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    zones: DataFrame,
    out_path: str,
    checkpoint: str,
    delay: str = "1 hour",
    once: bool = True,
) -> DataFrame | StreamingQuery:
    """Fifteen-minute pickup windows per zone, finalised by a watermark.

    A window is emitted once the watermark (latest pickup seen minus
    ``delay``) passes its end; trips arriving after that are discarded by the
    engine.  Append mode, so each window is written exactly once.  Event time
    counts the seconds of the wall clock, so no time zone shifts a window.
    Pickups later than now come from broken meter clocks: they would close
    every window at once, so they are left out here and remain in the trip table.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")

    def wall_clock(bound: str) -> Column:
        return F.timestamp_add("SECOND", F.unix_timestamp(bound), epoch)

    counts = (
        enriched_trips(feeds, zones, TABLE_PROFILE)
        .withColumn("_event_time", F.timestamp_seconds(F.unix_timestamp("tpep_pickup_datetime")))
        .where(F.col("_event_time") <= F.current_timestamp())
        .withWatermark("_event_time", delay)
        .groupBy("tpep_pickup_zone", F.window("_event_time", "15 minutes"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(
            "tpep_pickup_zone",
            wall_clock("window.start").alias("window_start"),
            wall_clock("window.end").alias("window_end"),
            "trips",
            "revenue",
        )
    )
    query = _start(counts, checkpoint, once).format("parquet").outputMode("append").start(out_path)
    if not once:
        return query
    _run(query)
    return spark.read.parquet(out_path)


def _side_output_batches(on_time_path: str, late_path: str, marks_path: str, delay_seconds: int):
    """``foreachBatch`` body splitting each batch at the watermark of earlier batches."""

    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        watermark = None
        if path_exists(spark, marks_path):
            marks = spark.read.parquet(marks_path).where(F.col("batch_id") < batch_id)
            watermark = marks.agg(F.max("watermark")).first()[0]
        pickup = F.col("tpep_pickup_datetime")
        late = pickup < F.lit(watermark).cast("timestamp_ntz") if watermark is not None else F.lit(False)
        late = F.coalesce(late, F.lit(False))
        # Read twice rather than held in memory, as a backlog may be large.
        batch.where(~late).write.mode("overwrite").parquet(f"{on_time_path}/batch={batch_id}")
        batch.where(late).write.mode("overwrite").parquet(f"{late_path}/batch={batch_id}")
        # Late trips are older than the watermark, so they can't move it.  A pickup
        # later than now comes from a broken meter clock and moves none either.
        on_time = spark.read.schema(batch.schema).parquet(f"{on_time_path}/batch={batch_id}")
        newest = on_time.where(pickup <= F.localtimestamp()).agg(F.max(pickup)).first()[0]
        candidates = [w for w in (watermark, newest and newest - dt.timedelta(seconds=delay_seconds)) if w is not None]
        mark = max(candidates) if candidates else None
        spark.createDataFrame([(batch_id, mark)], "batch_id long, watermark timestamp_ntz").write.mode(
            "overwrite"
        ).parquet(f"{marks_path}/batch={batch_id}")

    return split


def stream_late_trip_side_output(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    zones: DataFrame,
    root: str,
    checkpoint: str,
    delay_seconds: int = 3600,
    once: bool = True,
) -> DataFrame | StreamingQuery:
    """Divert trips arriving behind the watermark into a late-records table.

    The watermark after each micro-batch is the latest pickup seen so far
    minus the delay.  Each batch is split against the watermark of the
    batches before it: on-time rows go to ``root/on_time``, late rows to
    ``root/late`` for later repair.  Outputs are written per batch id with
    overwrite, so a replayed batch rewrites the same files.  Returns the late
    rows with a ``late`` flag alongside the on-time rows.
    """
    trips = enriched_trips(feeds, zones, TABLE_PROFILE)
    on_time, late, marks = f"{root}/on_time", f"{root}/late", f"{root}/_watermarks"
    query = _start(trips, checkpoint, once).foreachBatch(_side_output_batches(on_time, late, marks, delay_seconds)).start()
    if not once:
        return query
    _run(query)
    kept = spark.read.option("basePath", on_time).parquet(on_time).drop("batch").withColumn("late", F.lit(False))
    diverted = spark.read.option("basePath", late).parquet(late).drop("batch").withColumn("late", F.lit(True))
    return kept.unionByName(diverted)


__all__ = [
    "feed_stream",
    "stream_dedup_trips",
    "stream_enrich_trips",
    "stream_hourly_revenue",
    "stream_late_trip_side_output",
    "stream_windowed_trip_counts",
    "stream_zone_counts",
]
