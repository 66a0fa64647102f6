"""Trip feed readers.

A feed is a tree of Parquet files, delivered in folders of any depth.  Reading
it recursively disables partition discovery on purpose: folder names such as
``year=2025`` are delivery layout, not data, and must not become columns.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a trip feed (the yellow fleet's types and order).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)


# The green fleet counts passengers in whole numbers.
GREEN_FEED_SCHEMA = T.StructType(
    [T.StructField(f.name, T.LongType()) if f.name == "passenger_count" else f for f in FEED_SCHEMA]
)


def files_identity(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and change times of the files at ``path``; reads none of them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    names = F.concat_ws("|", F.regexp_extract("path", "[^/]*$", 0), "length", F.col("modificationTime").cast("double"))
    listed = files.select(names.alias("name")).agg(F.sort_array(F.collect_list("name")).alias("names"))
    return listed.select(F.sha1(F.concat_ws("\n", "names"))).first()[0][:16]


def read_feed(
    spark: SparkSession,
    root: str,
    schema: T.StructType | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Read every Parquet file below ``root`` (a folder tree or one file).

    With ``schema`` given, files are read with those column types, matched by
    name, so files whose columns come in another order still line up.  A file
    whose column cannot be read as the declared type fails the read.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


class TripData:
    """The tables of one delivery folder: ``<name>.parquet`` per table.

    Holds the yellow and green feeds, the late yellow delivery and the zone
    lookup.  Each is read lazily, once per instance; derived datasets such as
    the enriched trips are built from them on demand.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def identity(self, *names: str) -> str:
        """Changes whenever a file of one of these tables does."""
        return "-".join(files_identity(self.spark, self.path(name)) for name in names)

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.path(name))

    @cached_property
    def yellow(self) -> DataFrame:
        return self.table("yellow_trips")

    @cached_property
    def green(self) -> DataFrame:
        return self.table("green_trips")

    @cached_property
    def yellow_late(self) -> DataFrame:
        return self.table("yellow_late")

    @cached_property
    def zones(self) -> DataFrame:
        return self.spark.read.parquet(self.path("taxi_zones"))

    def feeds(self) -> dict[str, DataFrame]:
        """The fleet feeds keyed by their ``taxi_type`` label."""
        from taxilens.config import GREEN, YELLOW

        return {YELLOW: self.yellow, GREEN: self.green}
