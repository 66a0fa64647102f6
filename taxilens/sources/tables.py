"""Reading published tables back by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All columns of a catalog table, by its (possibly qualified) name."""
    return spark.table(name)


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str | Column] | None = None) -> DataFrame:
    """Up to ``n`` rows for inspection.

    Without an ordering the rows are whichever the scan reaches first, and
    Spark stops reading early.  With one, they are the first ``n`` by it
    (a top-k per partition, then one small merge; no full sort).
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
