"""Readers over file layouts built in the test's own folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taxilens.operators.prepare import union_feeds
from taxilens.sources.feeds import FEED_SCHEMA, read_feed
from taxilens.sources.lookup import read_zone_csv
from tests.support import data_dir, spark_rows


@pytest.fixture(scope="module")
def yellow(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "yellow_trips.parquet"))


def test_recursive_tree_with_declared_schema(spark, scratch, yellow):
    root = os.path.join(scratch, "tree")
    a, b, c = yellow.randomSplit([0.5, 0.3, 0.2], seed=3)
    a.write.parquet(os.path.join(root, "2025", "01"))
    b.select(*reversed(b.columns)).write.parquet(os.path.join(root, "year=2025", "late"))
    c.write.parquet(os.path.join(root, "deep", "a", "b", "c"))
    os.makedirs(os.path.join(root, "empty", "nothing"))
    got = read_feed(spark, root, FEED_SCHEMA)
    assert got.columns == [f.name for f in FEED_SCHEMA.fields]
    assert "year" not in got.columns
    assert spark_rows(got)[1] == spark_rows(yellow)[1]


def test_declared_schema_rejects_wrong_type(spark, scratch, yellow):
    root = os.path.join(scratch, "bad_tree")
    yellow.withColumn("VendorID", F.col("VendorID").cast("string")).write.parquet(root)
    with pytest.raises(Exception):
        read_feed(spark, root, FEED_SCHEMA).collect()


def test_union_rejects_missing_column(spark, yellow):
    green = yellow.drop("airport_fee")
    with pytest.raises(Exception):
        union_feeds({"yellow": yellow, "green": green}).schema


def test_union_widens_and_aligns_by_name(spark, yellow):
    green = yellow.withColumn("passenger_count", F.col("passenger_count").cast("bigint"))
    green = green.select(*reversed(green.columns))
    merged = union_feeds({"yellow": yellow, "green": green})
    assert dict(merged.dtypes)["passenger_count"] == "double"
    assert merged.count() == 2 * yellow.count()


def test_zone_csv(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    # Made-up lookup rows: a quoted comma, a placeholder, an empty name and
    # names with surrounding spaces.
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n')
        f.write('1,North,"Alpha, East",Core Zone\n')
        f.write('2,North,N/A,Core Zone\n')
        f.write('3,,,\n')
        f.write('4,South, Padded ,Outer Zone\n')
    inferred = read_zone_csv(spark, path, infer_types=True)
    assert dict(inferred.dtypes)["LocationID"] == "int"
    rows = {r[0]: r for r in inferred.collect()}
    assert rows[1]["Zone"] == "Alpha, East"
    assert rows[2]["Zone"] == "N/A"
    assert rows[3]["Zone"] is None and rows[3]["Borough"] is None
    assert rows[4]["Zone"] == " Padded "
    text = read_zone_csv(spark, path, infer_types=False)
    assert dict(text.dtypes)["LocationID"] == "string"
    assert text.count() == 4
