"""Late deliveries of the yellow feed, taken into the published tables and out again.

The published tables are the trips, the rejected records and both reports.
They form one release (see :mod:`taxilens.sinks.releases`), so a run publishes
all of them or none.  Each load brings its own trips, rejected records and sums
per zone and weekday.  Reports come from the sums of all loads, so a delivery
costs as much as it holds, however long the history is.

A release also keeps what each delivery held.  Its records are new if no
earlier delivery had them; only new ones are published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.config import TABLE_PROFILE, YELLOW
from taxilens.operators.prepare import union_feeds
from taxilens.plans.checks import with_reject_reasons
from taxilens.plans.datasets import enriched_trips
from taxilens.plans.incremental import new_delivery_rows
from taxilens.plans.pipelines import (
    TRIP_TABLE,
    WEEKDAY_TABLE,
    ZONE_TABLE,
    weekday_summary_from_partials,
    zone_report_from_partials,
    zone_weekday_partials,
)
from taxilens.sinks.releases import Folders, Release, ReleaseStore

REJECTED_TABLE = "rejected_trips"
PUBLISHED = (TRIP_TABLE, REJECTED_TABLE, ZONE_TABLE, WEEKDAY_TABLE)
SUMS = "zone_weekday_sums"
DELIVERED = "delivered_records"
INITIAL = "initial"
REPORT = "all"


def _copy(folders: Folders) -> Folders:
    return {table: {load: list(found) for load, found in loads.items()} for table, loads in folders.items()}


def _write_trips(store: ReleaseStore, after: Release, run: str, load: str, feeds: dict[str, DataFrame], zones: DataFrame, folders: Folders) -> None:
    """Write the valid trips of ``feeds`` and their sums, and add them to ``folders``."""
    trips = store.write(enriched_trips(feeds, zones, TABLE_PROFILE), after, run, f"{load}-{TRIP_TABLE}")
    written = store.spark.read.parquet(f"{store.root}/{trips}")
    sums = store.write(zone_weekday_partials(written, TABLE_PROFILE), after, run, f"{load}-{SUMS}")
    for table, folder in ((TRIP_TABLE, trips), (SUMS, sums)):
        folders.setdefault(table, {}).setdefault(load, []).append(folder)


def _write_new_records(store: ReleaseStore, after: Release, run: str, load: str, records: DataFrame, zones: DataFrame, folders: Folders) -> None:
    """Write valid records as trips and set the others aside with the rules they break."""
    checked = with_reject_reasons(union_feeds({YELLOW: records})).where(F.size("reject_reasons") > 0)
    rejected = store.write(checked, after, run, f"{load}-{REJECTED_TABLE}")
    folders.setdefault(REJECTED_TABLE, {}).setdefault(load, []).append(rejected)
    _write_trips(store, after, run, load, {YELLOW: records}, zones, folders)


def _publish(store: ReleaseStore, after: Release, run: str, folders: Folders) -> Release:
    """Write both reports from the sums of all loads, then commit."""
    sums = store.read(Release(0, folders), SUMS)
    whole = sums.groupBy("zone", "day").agg(
        *(F.sum(c).alias(c) for c in sums.columns if c.startswith(("n", "sum_"))),
        F.max("max_distance").alias("max_distance"),
        F.min("min_tip").alias("min_tip"),
    )
    reports = {
        ZONE_TABLE: zone_report_from_partials(whole, TABLE_PROFILE, with_revenue=True),
        WEEKDAY_TABLE: weekday_summary_from_partials(whole),
    }
    for table, report in reports.items():
        folders[table] = {REPORT: [store.write(report, after, run, table)]}
    return store.commit(after, folders)


def publish_feeds(store: ReleaseStore, feeds: dict[str, DataFrame], zones: DataFrame) -> Release:
    """Publish the trips of whole feeds as the first release, if there is none yet."""
    current = store.current()
    if current.number:
        return current
    folders: Folders = {}
    _write_trips(store, current, INITIAL, INITIAL, feeds, zones, folders)
    return _publish(store, current, INITIAL, folders)


def load_late_delivery(
    store: ReleaseStore, stored: DataFrame, delivery: DataFrame, delivery_id: str, zones: DataFrame
) -> Release:
    """Add the new records of a late yellow delivery to the published tables.

    ``stored`` is the yellow feed as first published.  New records are the
    delivery's distinct rows that equal no row of it or of an earlier delivery,
    nulls equal.  A delivery that was loaded before changes nothing.
    """
    current = store.current()
    if delivery_id in current.folders.get(DELIVERED, {}):
        return current
    run, folders = f"load-{delivery_id}", _copy(current.folders)
    columns = stored.columns
    earlier = stored
    if current.paths(DELIVERED):
        earlier = stored.unionByName(store.read(current, DELIVERED).select(*columns))
    new = new_delivery_rows(delivery, earlier)
    known = delivery.select(*columns).distinct()
    # Records that an earlier delivery had too are kept as well, in case that one is withdrawn.
    flagged = known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    held = flagged.groupBy(*columns).agg(F.max("is_new").alias("is_new"))
    folder = store.write(held, current, run, f"{delivery_id}-{DELIVERED}")
    folders.setdefault(DELIVERED, {})[delivery_id] = [folder]
    records = store.spark.read.parquet(f"{store.root}/{folder}").where("is_new").select(*columns)
    _write_new_records(store, current, run, delivery_id, records, zones, folders)
    return _publish(store, current, run, folders)


def withdraw_delivery(store: ReleaseStore, delivery_id: str, zones: DataFrame) -> Release:
    """Take a delivery back out, as if it had never been loaded.

    Records that only it brought disappear.  One that a later delivery held too
    is published once, as new in the first of those.  Withdrawing a delivery
    that isn't loaded changes nothing.
    """
    current = store.current()
    loads = list(current.folders.get(DELIVERED, {}))
    if delivery_id not in loads:
        return current
    run, folders = f"withdraw-{delivery_id}", _copy(current.folders)
    withdrawn = store.read(current, DELIVERED, delivery_id).where("is_new").drop("is_new")
    columns = withdrawn.columns
    for table in (DELIVERED, TRIP_TABLE, REJECTED_TABLE, SUMS):
        del folders[table][delivery_id]
    later = loads[loads.index(delivery_id) + 1 :]
    if later:
        held = [store.read(current, DELIVERED, load).select(*columns, F.lit(at).alias("load")) for at, load in enumerate(later)]
        both = reduce(DataFrame.unionByName, held).unionByName(withdrawn.withColumn("load", F.lit(None).cast("int")))
        shared = both.groupBy(*columns).agg(F.count_if(F.col("load").isNull()).alias("lost"), F.min("load").alias("load"))
        shared = shared.where("lost > 0 and load is not null").drop("lost")
        restored = store.spark.read.parquet(f"{store.root}/{store.write(shared, current, run, 'restored')}")
        for at, load in enumerate(later):
            records = restored.where(F.col("load") == at).drop("load")
            _write_new_records(store, current, run, load, records, zones, folders)
            was_new = store.read(current, DELIVERED, load)
            now = was_new.unionByName(records.withColumn("is_new", F.lit(True))).groupBy(*columns).agg(F.max("is_new").alias("is_new"))
            folders[DELIVERED][load] = [store.write(now, current, run, f"{load}-{DELIVERED}")]
    return _publish(store, current, run, folders)


def published_trip_counts(store: ReleaseStore, release: Release, namespace: str) -> DataFrame:
    """Trips per row of both reports, and the rows of the trips and rejected records, read back by table name."""
    store.name_tables(release, namespace, PUBLISHED)
    spark = store.spark

    def report(table: str, group: str, trips: str) -> DataFrame:
        return spark.table(f"{namespace}.{table}").select(
            F.lit(table).alias("table_name"), F.col(group).alias("group_name"), F.col(trips).alias("trips")
        )

    def rows(table: str) -> DataFrame:
        counted = spark.table(f"{namespace}.{table}").agg(F.count("*").alias("trips"))
        return counted.select(F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("group_name"), "trips")

    reports = [
        report(ZONE_TABLE, TABLE_PROFILE.pickup_zone, "total_trips"),
        report(WEEKDAY_TABLE, "pickup_day_of_week", "total_trips_per_day"),
    ]
    return reduce(DataFrame.unionByName, [*reports, rows(TRIP_TABLE), rows(REJECTED_TABLE)])
