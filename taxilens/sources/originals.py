"""Original trip files of several fleets and years, read as one feed layout.

Original files differ in column names, letter case, types and column sets.
Files are grouped by the schema in their footers, and each group is read with
its own schema and mapped to the feed layout, so no file is read with the
types of another.
"""

from __future__ import annotations

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.operators.prepare import union_feeds
from taxilens.sources.feeds import FEED_SCHEMA

# Other names of feed columns in original files, in lower case.
OTHER_NAMES = {"lpep_pickup_datetime": "tpep_pickup_datetime", "lpep_dropoff_datetime": "tpep_dropoff_datetime"}
# Columns of original files that the feed layout leaves out.
LEFT_OUT = frozenset({"trip_type"})
FOOTERS_AT_ONCE = 16


def files_by_schema(spark: SparkSession, root: str) -> dict[T.StructType, list[str]]:
    """All Parquet files below ``root``, grouped by the schema in their footers."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    paths = sorted(row["path"] for row in listed.load(root).select("path").collect())
    groups: defaultdict[str, list[str]] = defaultdict(list)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for path, schema in zip(paths, pool.map(lambda path: spark.read.parquet(path).schema.json(), paths)):
            groups[schema].append(path)
    return {T.StructType.fromJson(json.loads(schema)): found for schema, found in groups.items()}


def checked_cast(column: str, source: T.DataType, target: T.DataType) -> Column:
    """A column as another type; a value that this type can't hold exactly fails the job."""
    value = F.col(f"`{column}`")
    if source == target:
        return value
    cast = value.try_cast(target)
    problem = F.concat(F.lit(f"{column} doesn't fit {target.simpleString()}: "), value.cast("string"))
    return F.when(cast.try_cast(source).eqNullSafe(value), cast).otherwise(F.raise_error(problem).cast(target))


def to_feed_layout(original: DataFrame) -> DataFrame:
    """Rows of original files with the names, types and order of a feed.

    Columns that the files lack are null.  A column that is neither part of the
    layout nor known to be left out is an error, as is a name that occurs twice.
    """
    found: dict[str, T.StructField] = {}
    layout = {field.name.lower(): field for field in FEED_SCHEMA}
    for field in original.schema:
        name = field.name.lower()
        name = OTHER_NAMES.get(name, name)
        if name in LEFT_OUT:
            continue
        if name not in layout or name in found:
            raise ValueError(f"unexpected column {field.name}")
        found[name] = field

    def column(name: str, field: T.StructField) -> Column:
        if name not in found:
            return F.lit(None).cast(field.dataType).alias(field.name)
        return checked_cast(found[name].name, found[name].dataType, field.dataType).alias(field.name)

    return original.select(*(column(name, field) for name, field in layout.items()))


def read_original_files(spark: SparkSession, root: str) -> DataFrame:
    """Every row of all original files below ``root``, in the feed layout; nothing is filtered."""
    groups = files_by_schema(spark, root)
    if not groups:
        return spark.createDataFrame([], FEED_SCHEMA)
    read = (to_feed_layout(spark.read.schema(schema).parquet(*paths)) for schema, paths in groups.items())
    return reduce(DataFrame.unionByName, read)


def unify_original_files(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Original files of several fleets as one feed, tagged with ``taxi_type``; ``roots`` maps fleets to folders."""
    return union_feeds({fleet: read_original_files(spark, root) for fleet, root in roots.items()})
