"""Partitioned files are written without sorting the rows."""

from __future__ import annotations

import glob
import time

from pyspark.sql import functions as F

from taxilens.sinks.files import write_partitioned


def test_folders_are_written_while_rows_are_read(spark, scratch):
    path = f"{scratch}/written_at_once"

    def numbers(batches):
        import pyarrow as pa

        for batch in batches:
            for _ in range(4):
                yield pa.RecordBatch.from_pydict({"n": list(range(20_000)), "part": [0, 1] * 10_000})
            deadline = time.time() + 10
            while not (files := glob.glob(f"{path}/**/part=*/*.parquet", recursive=True)) and time.time() < deadline:
                time.sleep(0.1)
            yield pa.RecordBatch.from_pydict({"n": [-len(files)], "part": [0]})

    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_partitioned(spark.range(1, numPartitions=1).mapInArrow(numbers, "n long, part long"), path, "part")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    written = spark.read.parquet(path)
    assert written.count() == 80_001
    assert written.agg(F.min("n")).first()[0] < 0
