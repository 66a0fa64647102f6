"""Catalog tables.

Tables get an explicit location, so a rerun in a fresh session (whose catalog
may not know the table yet) overwrites the same files instead of failing on a
leftover folder.  Parquet is the default format; ``format="delta"`` works
where Delta Lake is installed and gives an atomic overwrite with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create a schema if it does not exist yet (optionally at a location)."""
    ddl = f"CREATE SCHEMA IF NOT EXISTS {_quote(namespace)}"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)
    return namespace


def overwrite_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Create table ``name`` from ``df`` or replace its contents."""
    writer = df.write.format(fmt).mode("overwrite")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name
