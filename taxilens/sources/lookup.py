"""Zone lookup readers.

The lookup arrives as a CSV with a header.  It can be read with inferred types
(``LocationID`` becomes an integer) or with every column as text; the joins in
:mod:`taxilens.operators.prepare` accept both, because they cast the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


# Stands for a quoted empty field while a file is read; no text file holds it.
_QUOTED_EMPTY = "\x00"


def read_zone_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup CSV with every column as text; a quoted empty field is an empty text, not null."""
    rows = _csv_reader(spark).option("emptyValue", _QUOTED_EMPTY).csv(path)
    return rows.select(*(F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in rows.columns))


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def read_zone_csv(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """Read a zone lookup CSV with a header row.

    Quoted fields may hold commas; an empty field reads as null and any other
    text, such as ``N/A``, stays text.  Spaces around a name are kept: names
    differing only by a trailing space are distinct zones.
    """
    return _csv_reader(spark).option("inferSchema", str(infer_types).lower()).csv(path)


def read_zone_lookup(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """Read a zone lookup from CSV or Parquet, chosen by the path's suffix."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_zone_csv(spark, path, infer_types=infer_types)
    return spark.read.parquet(path)
