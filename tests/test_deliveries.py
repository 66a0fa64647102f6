"""Late deliveries: stops and reruns, several deliveries, and taking one back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taxilens.plans import deliveries
from taxilens.sinks.releases import ReleaseStore
from taxilens.sources.feeds import TripData
from tests.support import data_dir, same_value, spark_rows


class Stop(Exception):
    """Ends a run at a chosen step."""


def _tables(store: ReleaseStore) -> dict[str, list[tuple]]:
    release = store.current()
    return {table: spark_rows(store.read(release, table))[1] for table in deliveries.PUBLISHED if release.paths(table)}


def _same(a: dict, b: dict) -> bool:
    return a.keys() == b.keys() and all(
        len(a[t]) == len(b[t]) and all(same_value(x, y, 1e-9) for x, y in zip(a[t], b[t])) for t in a
    )


@pytest.fixture(scope="module")
def data(spark) -> TripData:
    return TripData(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def loaded(spark, scratch, data) -> dict:
    """The tables after an undisturbed load."""
    store = ReleaseStore(spark, os.path.join(scratch, "undisturbed"))
    deliveries.publish_feeds(store, data.feeds(), data.zones)
    deliveries.load_late_delivery(store, data.yellow, data.yellow_late, "late", data.zones)
    return _tables(store)


def test_a_stop_after_any_step_changes_nothing(spark, scratch, data, loaded, monkeypatch):
    store = ReleaseStore(spark, os.path.join(scratch, "stopped"))
    deliveries.publish_feeds(store, data.feeds(), data.zones)
    before, write, commit = _tables(store), ReleaseStore.write, ReleaseStore.commit
    steps = []

    def stopping_write(self, df, after, run, step):
        folder = write(self, df, after, run, step)
        if step not in steps:
            steps.append(step)
            raise Stop(step)
        return folder

    def stopping_commit(self, after, folders):
        if "commit" not in steps:
            steps.append("commit")
            raise Stop("commit")
        return commit(self, after, folders)

    monkeypatch.setattr(ReleaseStore, "write", stopping_write)
    monkeypatch.setattr(ReleaseStore, "commit", stopping_commit)
    while True:
        try:
            deliveries.load_late_delivery(store, data.yellow, data.yellow_late, "late", data.zones)
            break
        except Stop:
            assert store.current().number == 1
    assert len(steps) == 7 and _same(_tables(store), loaded)
    assert len(before["raw_trips"]) < len(loaded["raw_trips"])
    release = store.current()
    assert deliveries.load_late_delivery(store, data.yellow, data.yellow_late, "late", data.zones) == release
    counts = deliveries.published_trip_counts(store, release, "stopped_run").groupBy("table_name").agg(F.sum("trips")).collect()
    totals = dict(map(tuple, counts))
    assert totals["zone_summary"] == totals["zone_days_summary"] == totals["raw_trips"] == len(loaded["raw_trips"])


def test_a_withdrawn_delivery_leaves_no_trace(spark, scratch, data):
    half = F.pmod(F.xxhash64("tpep_pickup_datetime"), F.lit(3))
    late = data.yellow_late
    parts = {"first": late.where(half < 2), "second": late.where(half > 0), "third": late.where(half != 1)}
    tables = []
    for name, loads in (("with", ["first", "second", "third"]), ("without", ["second", "third"])):
        store = ReleaseStore(spark, os.path.join(scratch, name))
        deliveries.publish_feeds(store, data.feeds(), data.zones)
        for load in loads:
            deliveries.load_late_delivery(store, data.yellow, parts[load], load, data.zones)
        deliveries.withdraw_delivery(store, "first", data.zones)
        tables.append(_tables(store))
        if name == "with":
            # What the second delivery got back is its own now, and goes with it.
            deliveries.withdraw_delivery(store, "second", data.zones)
            alone = ReleaseStore(spark, os.path.join(scratch, "alone"))
            deliveries.publish_feeds(alone, data.feeds(), data.zones)
            deliveries.load_late_delivery(alone, data.yellow, parts["third"], "third", data.zones)
            assert _same(_tables(store), _tables(alone))
    assert _same(*tables)


def test_two_runs_cannot_publish_the_same_release(spark, scratch):
    store = ReleaseStore(spark, os.path.join(scratch, "contested"))
    start = store.current()
    store.commit(start, {})
    with pytest.raises(RuntimeError, match="another run"):
        store.commit(start, {})
