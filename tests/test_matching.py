"""Rows that may equal others are found without shuffling the rest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilens.operators.matching import flag_candidates
from taxilens.operators.prepare import union_feeds
from taxilens.plans import checks, incremental
from taxilens.plans.settlement import settle_refunds
from taxilens.sources.feeds import TripData
from tests.support import data_dir


def test_every_wanted_hash_is_flagged_and_hardly_another(spark):
    rows = spark.range(200_000).withColumn("_hash", F.xxhash64("id"))
    flagged = flag_candidates(rows, rows.where("id % 100 = 0"))
    assert flagged.columns == ["id", "_hash", "_candidate"]
    counts = dict(map(tuple, flagged.where("_candidate").groupBy(F.expr("id % 100 = 0")).count().collect()))
    assert counts[True] == 2_000 and counts.get(False, 0) < 50


@pytest.mark.parametrize("job", ["repeats", "new rows", "summary", "refunds"])
def test_only_rows_that_may_match_are_shuffled(spark, job):
    data = TripData(spark, data_dir("odd"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Tables too large for Spark to broadcast by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {
            "repeats": lambda: checks.duplicate_trip_report({"yellow": data.yellow, "green": data.green}),
            "new rows": lambda: incremental.new_delivery_rows(data.yellow_late, data.yellow),
            "summary": lambda: incremental.late_delivery_summary(data.yellow, data.yellow_late, "late"),
            "refunds": lambda: settle_refunds(union_feeds(data.feeds())),
        }[job]()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
