"""File outputs: one-file reports, dated snapshots and folder checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def overwrite_single_file(df: DataFrame, path: str) -> str:
    """Replace the folder ``path`` with exactly one Parquet part file.

    Meant for reports, whose size is bounded by their keys.  ``repartition(1)``
    adds a shuffle after the aggregation, so the aggregation itself keeps its
    full parallelism and only the small result meets in one task.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)
    return path


# More folders than this make a task sort the rest of its rows by folder.
OPEN_FOLDERS = 200


def write_partitioned(df: DataFrame, path: str, *partition_by: str, mode: str = "errorifexists", **options: object) -> None:
    """Write Parquet folders by the values of some columns, without sorting or shuffling the rows.

    Each task keeps a file open in every folder that it meets.  Otherwise it
    would hold and sort all its rows to write one folder after the other.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_FOLDERS)
    try:
        df.write.options(**options).partitionBy(*partition_by).parquet(path, mode=mode)
    finally:
        conf.set(setting, before)


def dated_snapshot_path(root: str, report: str, run_date: dt.date) -> str:
    """``root/report/YYYY-MM-DD/report.parquet``."""
    return f"{root.rstrip('/')}/{report}/{run_date.isoformat()}/{report}.parquet"


def write_dated_snapshot(df: DataFrame, root: str, report: str, run_date: dt.date) -> str:
    """Write a report for one run date; a rerun on that date replaces only it."""
    return overwrite_single_file(df, dated_snapshot_path(root, report, run_date))
