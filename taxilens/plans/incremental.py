"""Incremental maintenance of published data.

Every job here is idempotent and restartable because each delivery lands in
its own folder, written with ``overwrite``:

* a stored feed is a folder with one sub-folder per load, ``load=<id>``,
  each partitioned by pickup month; merging a delivery rewrites only
  ``load=<delivery id>``, computed against all *other* loads, so a rerun or a
  restart after a crash writes the same rows again instead of appending them
  twice;
* a ledger beside the data (``_ledger``, ignored by Spark's file listing)
  records which deliveries were loaded, written after the data;
* monthly trip partitions are published as releases, so a rewritten month
  replaces the old one when it is complete and leaves the others untouched;
* the zone dimension is kept as numbered snapshots; an upsert writes the next
  snapshot and readers take the newest complete one.

Row equality for deliveries is whole-row, nulls equal: one aggregation keyed
by the row over both sides, so repeated rows collapse before the shuffle.
Rows of different pickup months can never be equal, so a merge reads only the
stored months the delivery touches (partition pruning): its cost follows the
delivery's span, not the length of the stored history.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilens import config
from taxilens.config import TABLE_PROFILE
from taxilens.functions import pickup_month
from taxilens.operators.matching import flag_candidates
from taxilens.plans.datasets import enriched_trips
from taxilens.sinks.files import list_subfolders, path_exists, write_partitioned
from taxilens.sinks.releases import ReleaseStore

LOAD = "load"
MONTH = "pickup_month"
LEDGER = "_ledger"


def _load_path(root: str, load_id: str) -> str:
    return f"{root.rstrip('/')}/{LOAD}={load_id}"


def read_loads(
    spark: SparkSession, root: str, exclude: str | None = None, months: list[str | None] | None = None
) -> DataFrame:
    """All complete loads of a stored table, optionally only some pickup months.

    The load and month folder columns are dropped; the month filter prunes
    partitions, so unneeded months are never read.
    """
    df = spark.read.option("basePath", root).parquet(*_complete_loads(spark, root, exclude))
    if months is not None:
        month = F.col(MONTH).cast("string")
        keep = month.isin([m for m in months if m is not None])
        if None in months:
            keep = keep | F.col(MONTH).isNull()
        df = df.where(keep)
    return df.drop(LOAD, MONTH)


def read_load(spark: SparkSession, root: str, load_id: str, schema: StructType | None = None) -> DataFrame:
    """One load of a stored table, without its month folder column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_load_path(root, load_id)).drop(MONTH)


def delivery_months(delivery: DataFrame) -> list[str | None]:
    """The pickup months a delivery touches (a handful of values)."""
    return [r[0] for r in delivery.select(pickup_month().alias("m")).distinct().collect()]


def _complete_loads(spark: SparkSession, root: str, exclude: str | None = None) -> list[str]:
    paths = []
    for name in list_subfolders(spark, root):
        if not name.startswith(f"{LOAD}=") or name == f"{LOAD}={exclude}":
            continue
        path = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            paths.append(path)
    if not paths:
        raise FileNotFoundError(f"no complete load under {root}")
    return paths


def has_load(spark: SparkSession, root: str, load_id: str) -> bool:
    return path_exists(spark, f"{_load_path(root, load_id)}/_SUCCESS")


def write_load(df: DataFrame, root: str, load_id: str) -> str:
    """Write (or rewrite) one load of a stored table, partitioned by pickup month.

    Each task writes the months it holds; no shuffle gathers a month.
    """
    path = _load_path(root, load_id)
    write_partitioned(df.withColumn(MONTH, pickup_month()), path, MONTH, mode="overwrite")
    return path


def _with_equal_rows(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """The delivery and every stored row that may equal one of its rows, told apart by ``_stored``.

    The rest of the store is left out where it is read, before any shuffle.
    """
    tagged = delivery.select(*stored.columns).withColumn("_stored", F.lit(False)).unionByName(
        stored.withColumn("_stored", F.lit(True))
    )
    hashed = tagged.withColumn("_hash", F.xxhash64(*stored.columns))
    return flag_candidates(hashed, hashed.where(~F.col("_stored"))).where("_candidate")


def new_delivery_rows(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct delivery rows equal to no stored row (nulls equal).

    Written as one aggregation over the tagged union of both sides rather
    than ``subtract``: ``subtract`` becomes an anti-join that shuffles every
    stored row by its value, so a row repeated across a third of the store
    would land in one task.  Grouping by the row collapses repeats on each
    partition before the single shuffle, and grouping treats nulls (and NaN)
    as equal, as whole-row equality requires.  Stored rows that can't equal a
    delivery row stay out of the shuffle.
    """
    seen = _with_equal_rows(delivery, stored).groupBy(*stored.columns).agg(F.max("_stored").alias("_seen"))
    return seen.where(~F.col("_seen")).drop("_seen")


def merge_late_delivery(
    spark: SparkSession,
    stored_root: str,
    delivery: DataFrame,
    delivery_id: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add a late delivery's unseen rows to a stored feed; reruns change nothing.

    ``initial`` seeds an empty store as its first load.  Returns the stored
    feed after the merge.
    """
    if initial is not None and not has_load(spark, stored_root, "initial"):
        write_load(initial, stored_root, "initial")
    others = read_loads(spark, stored_root, exclude=delivery_id, months=delivery_months(delivery))
    write_load(new_delivery_rows(delivery, others), stored_root, delivery_id)
    return read_loads(spark, stored_root)


def loaded_deliveries(spark: SparkSession, table_root: str) -> DataFrame:
    """The ledger of a table: one row per delivery id loaded into it."""
    path = f"{table_root.rstrip('/')}/{LEDGER}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "delivery_id string, trips bigint, loaded_at timestamp")
    return spark.read.parquet(path).groupBy("delivery_id").agg(
        F.max("trips").alias("trips"), F.max("loaded_at").alias("loaded_at")
    )


def _record_delivery(spark: SparkSession, table_root: str, delivery_id: str, trips: int) -> None:
    row = spark.createDataFrame(
        [(delivery_id, trips, dt.datetime.now())], "delivery_id string, trips bigint, loaded_at timestamp"
    )
    row.write.mode("append").parquet(f"{table_root.rstrip('/')}/{LEDGER}")


def publish_trips_load(
    spark: SparkSession, table_root: str, feeds: dict[str, DataFrame], zones: DataFrame, load_id: str = "initial"
) -> DataFrame:
    """Publish table-profile trips as one load of a load-partitioned trip table."""
    if not has_load(spark, table_root, load_id):
        write_load(enriched_trips(feeds, zones, TABLE_PROFILE), table_root, load_id)
    return read_loads(spark, table_root)


def incremental_enriched_append(
    spark: SparkSession,
    table_root: str,
    stored_yellow_root: str,
    delivery: DataFrame,
    delivery_id: str,
    zones: DataFrame,
) -> DataFrame:
    """Extend the published trips with a late yellow delivery, enriching only new rows.

    Steps, each safe to repeat: merge the delivery into the stored yellow feed
    (its own load), enrich exactly that load's rows and write them as the
    trip table's load of the same id, then record the delivery in the ledger.
    A restart at any point redoes the unfinished steps with the same rows.
    """
    ledger = loaded_deliveries(spark, table_root)
    done = ledger.where(F.col("delivery_id") == delivery_id).limit(1).count() > 0
    if not done:
        others = read_loads(spark, stored_yellow_root, exclude=delivery_id, months=delivery_months(delivery))
        write_load(new_delivery_rows(delivery, others), stored_yellow_root, delivery_id)
        # A delivery without new rows leaves a load without files, which has no schema of its own.
        new_rows = read_load(spark, stored_yellow_root, delivery_id, others.schema)
        enriched = enriched_trips({config.YELLOW: new_rows}, zones, TABLE_PROFILE)
        write_load(enriched, table_root, delivery_id)
        written = read_load(spark, table_root, delivery_id, enriched.schema).count()
        _record_delivery(spark, table_root, delivery_id, written)
    return read_loads(spark, table_root)


def monthly_partitioned_trips(
    spark: SparkSession, enriched: DataFrame, root: str, months: list[str] | None = None
) -> DataFrame:
    """Write trips partitioned by pickup month.

    Each task writes the months it holds (no shuffle: a month can be a third
    of the data, so it is never gathered into one task).  With ``months``
    given, only those months are replaced; otherwise the whole dataset is.
    Readers see the months before until the new ones are complete.  A replaced
    month without trips is left empty.  Returns trips per month, read back
    from the dataset.
    """
    store = ReleaseStore(spark, root)
    release = store.current()
    df = enriched.withColumn(MONTH, pickup_month())
    kept: dict[str, list[str]] = {}
    if months is not None:
        df = df.where(F.col(MONTH).isin(months))
        kept = {month: folders for month, folders in release.folders.get("trips", {}).items() if month not in months}
    folder = store.write(df, release, uuid4().hex, "trips", MONTH)
    names = [name for name in list_subfolders(spark, f"{store.root}/{folder}") if name.startswith(f"{MONTH}=")]
    written = {name.split("=", 1)[1]: [f"{folder}/{name}"] for name in names}
    release = store.commit(release, {"trips": kept | written})
    stored = store.read(release, "trips") if release.paths("trips") else enriched.limit(0)
    return stored.groupBy(pickup_month().alias(MONTH)).agg(F.count(F.lit(1)).alias("trips"))


SNAPSHOT = "snapshot"


def _snapshots(spark: SparkSession, root: str) -> list[int]:
    found = []
    for name in list_subfolders(spark, root):
        if name.startswith(f"{SNAPSHOT}=") and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def current_dimension(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot of a dimension, or None if it is empty."""
    snaps = _snapshots(spark, root)
    if not snaps:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{SNAPSHOT}={snaps[-1]:08d}")


def zone_dimension_upsert(spark: SparkSession, root: str, delivery: DataFrame) -> DataFrame:
    """Upsert a lookup delivery into the zone dimension, one row per id.

    Ids in the delivery take its values (identical repeated rows collapse);
    ids absent from it keep their row.  The result is written as the next
    snapshot, so readers never see a half-written dimension; a delivery that
    changes nothing writes no snapshot.
    """
    incoming = delivery.select(
        F.col("LocationID").try_cast("bigint").alias("LocationID"), "Borough", "Zone", "service_zone"
    ).dropDuplicates(["LocationID"])
    current = current_dimension(spark, root)
    if current is None:
        merged = incoming
    else:
        ids = incoming.select(F.col("LocationID").alias("id"))
        kept = current.join(ids, F.col("LocationID").eqNullSafe(F.col("id")), "left_anti")
        merged = kept.unionByName(incoming)
        unchanged = merged.exceptAll(current).limit(1).count() == 0 and current.exceptAll(merged).limit(1).count() == 0
        if unchanged:
            return current
    snaps = _snapshots(spark, root)
    nxt = (snaps[-1] + 1) if snaps else 1
    path = f"{root.rstrip('/')}/{SNAPSHOT}={nxt:08d}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def restated_zone_summary(feeds: dict[str, DataFrame], zones: DataFrame, new_yellow: DataFrame) -> DataFrame:
    """The pickup zone report before and after adding late yellow rows.

    One pass: the new rows join the feeds flagged as new, and one aggregate
    yields both versions of every zone's trips and revenue.
    """
    flagged = {label: df.withColumn("_new", F.lit(False)) for label, df in feeds.items()}
    extra = new_yellow.withColumn("_new", F.lit(True))
    flagged[config.YELLOW] = flagged[config.YELLOW].unionByName(extra)
    trips = enriched_trips(flagged, zones, TABLE_PROFILE)
    old = ~F.col("_new")
    return trips.groupBy("tpep_pickup_zone").agg(
        F.count_if(old).alias("trips_before"),
        F.count(F.lit(1)).alias("trips_after"),
        F.count_if(F.col("_new")).alias("trip_change"),
        F.sum(F.when(old, F.col("total_amount"))).alias("revenue_before"),
        F.sum("total_amount").alias("revenue_after"),
    )


def late_delivery_summary(stored: DataFrame, delivery: DataFrame, source: str) -> DataFrame:
    """Profile of a late delivery against the stored feed, before merging it.

    One row: the delivery's rows, its distinct rows, rows resent (equal to a
    stored row), distinct rows that are new, repeats inside the delivery, and
    its pickup range with the count of pickups before the reporting period.
    One aggregation keyed by the row over the delivery and the stored rows that
    may equal one of its rows, then one small total.
    """
    per_row = (
        _with_equal_rows(delivery, stored)
        .groupBy(*stored.columns)
        .agg(F.count_if(~F.col("_stored")).alias("_copies"), F.max("_stored").alias("_stored_too"))
        .where(F.col("_copies") > 0)
    )
    stored_too = F.col("_stored_too")
    start = F.lit(config.PERIOD_START).cast("timestamp_ntz")
    return per_row.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(stored_too, F.col("_copies"))), F.lit(0)).alias("resent_rows"),
        F.count_if(~stored_too).alias("new_distinct_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeats_in_delivery"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
        F.coalesce(F.sum(F.when(F.col("tpep_pickup_datetime") < start, F.col("_copies"))), F.lit(0)).alias(
            "pickups_before_period"
        ),
    )
