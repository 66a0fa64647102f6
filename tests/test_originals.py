"""Original trip files of different layouts read as one feed."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from taxilens.sources.feeds import FEED_SCHEMA
from taxilens.sources.originals import files_by_schema, read_original_files, to_feed_layout


def test_layouts_are_mapped_by_name_and_missing_columns_are_null(spark, scratch):
    root = os.path.join(scratch, "originals")
    one = spark.sql("SELECT 1 AS trip_type, 7 AS pulocationid, timestamp_ntz'2025-01-01 00:00:00.5' AS lpep_pickup_datetime, 2 AS VendorID")
    two = spark.sql("SELECT 3L AS VENDORID, 1.0 AS Airport_fee, 4L AS passenger_count")
    for name, rows in (("a", one), ("b/c", two), ("d", one)):
        rows.coalesce(1).write.parquet(f"{root}/{name}")
    assert sorted(map(len, files_by_schema(spark, root).values())) == [1, 2]
    found = read_original_files(spark, root)
    assert found.schema.simpleString() == FEED_SCHEMA.simpleString()
    rows = sorted((r["VendorID"], r["PULocationID"], r["airport_fee"], r["passenger_count"], r["trip_distance"]) for r in found.collect())
    assert rows == [(2, 7, None, None, None)] * 2 + [(3, None, 1.0, 4.0, None)]


@pytest.mark.parametrize("value", ["1.5D AS PULocationID", "'x' AS VendorID", "9007199254740993L AS trip_distance", "1e300D AS DOLocationID"])
def test_a_value_that_does_not_fit_is_an_error(spark, value):
    with pytest.raises(PySparkException, match="doesn't fit"):
        to_feed_layout(spark.sql(f"SELECT {value}")).collect()


@pytest.mark.parametrize("columns", ["1 AS surprise", "1 AS vendorid, 2 AS other, 3 AS trip_type"])
def test_an_unknown_column_is_an_error(spark, columns):
    with pytest.raises(ValueError, match="unexpected column"):
        to_feed_layout(spark.sql(f"SELECT {columns}"))
