"""Data-quality checks on the raw feeds and the zone lookup.

These run before cleaning, on every raw row.  To find repeats, row hashes are
counted first, and whole rows are shuffled and compared only where a hash
occurs more than once.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens import config
from taxilens.functions import duration_minutes, pickup_date
from taxilens.operators.matching import flag_candidates
from taxilens.operators.prepare import validity_checks
from taxilens.sinks.releases import ReleaseStore

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def with_reject_reasons(unified: DataFrame, duration_col: str = "duration_min") -> DataFrame:
    """Add the duration and ``reject_reasons``: the broken rules, in rule order."""
    df = unified.withColumn(duration_col, duration_minutes())
    reasons = [F.when(broken, F.lit(rule)) for rule, broken in validity_checks(duration_col).items()]
    return df.withColumn("reject_reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))


def write_quarantine(spark: SparkSession, unified: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write valid trips and rejected rows in one pass; return both as read back.

    Every raw row is tagged with its broken rules and written once, partitioned
    by ``status`` (``valid`` or ``rejected``), so the feeds are scanned a single
    time for both tables and kept plus rejected always equals the input.
    Rewriting replaces both tables at once, when the new ones are complete.
    """
    tagged = with_reject_reasons(unified)
    status = F.when(F.size("reject_reasons") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
    store = ReleaseStore(spark, root)
    release = store.current()
    folder = store.write(tagged.withColumn("status", status), release, uuid4().hex, "trips", "status")
    stored = store.read(store.commit(release, {"trips": {"all": [folder]}}), "trips")
    valid = stored.where(F.col("status") == "valid").drop("status", "reject_reasons")
    rejected = stored.where(F.col("status") == "rejected").drop("status")
    return valid, rejected


def _period_literal(value):
    return F.lit(value).cast("timestamp_ntz")


def outside_period(ts: str = "tpep_pickup_datetime"):
    """True when the pickup lies outside the reporting period (wall-clock)."""
    start = _period_literal(config.PERIOD_START)
    end = _period_literal(config.PERIOD_END)
    return (F.col(ts) < start) | (F.col(ts) >= end)


def trip_quality_report(unified: DataFrame, zones: DataFrame) -> DataFrame:
    """Per fleet: raw rows, failures per rule, kept rows, repeats and other problems.

    Checks of single rows are counted where the rows are read, so only a few
    numbers per task are shuffled; repeats are found by :func:`repeated_rows`.
    """
    broken = validity_checks("duration_min")
    ids = (
        zones.select(F.col("LocationID").try_cast("bigint").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    )
    rows = unified.join(ids, F.col("PULocationID") == F.col("_known"), "left").withColumn("duration_min", duration_minutes())
    counts = rows.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(broken["distance"]).alias("failed_distance"),
        F.count_if(broken["fare"]).alias("failed_fare"),
        F.count_if(broken["duration"]).alias("failed_duration"),
        F.count_if(~(broken["distance"] | broken["fare"] | broken["duration"])).alias("kept"),
        F.count_if(F.col("_known").isNull()).alias("unknown_pickup_zone"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(outside_period()).alias("outside_period"),
    )
    extra = repeated_rows(unified, "taxi_type").groupBy("taxi_type").agg(F.sum(F.col("copies") - 1).alias("extra_copies"))
    found = counts.join(extra, "taxi_type", "left").fillna(0, ["extra_copies"])
    before = found.columns.index("unknown_pickup_zone")
    return found.select(*found.columns[:before], "extra_copies", *found.columns[before:-1])


def feed_schema_check(spark: SparkSession, yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Compare two feed schemas column by column (metadata only, no rows read)."""
    ys = {f.name: (i + 1, f.dataType) for i, f in enumerate(yellow.schema.fields)}
    gs = {f.name: (i + 1, f.dataType) for i, f in enumerate(green.schema.fields)}
    names = list(ys) + [n for n in gs if n not in ys]
    rows = []
    for name in names:
        y, g = ys.get(name), gs.get(name)
        if y is None:
            status = "missing_in_yellow"
        elif g is None:
            status = "missing_in_green"
        elif y[1] == g[1]:
            status = "same"
        elif isinstance(y[1], NUMERIC_TYPES) and isinstance(g[1], NUMERIC_TYPES):
            status = "widened"
        else:
            status = "incompatible"
        rows.append(
            (
                name,
                y[1].simpleString() if y else None,
                g[1].simpleString() if g else None,
                y[0] if y else None,
                g[0] if g else None,
                status,
            )
        )
    schema = "column_name string, yellow_type string, green_type string, yellow_position int, green_position int, status string"
    return spark.createDataFrame(rows, schema)


def duplicate_trip_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per source table: each row that occurs more than once, with its copy count."""
    labelled = [df.select(F.lit(name).alias("source"), *config.FEED_COLUMNS) for name, df in feeds.items()]
    return repeated_rows(reduce(DataFrame.unionByName, labelled), "source")


def repeated_rows(feeds: DataFrame, label: str) -> DataFrame:
    """Rows that occur more than once under one ``label``, with their number of ``copies``.

    Row hashes are counted first; only rows whose hash may repeat are shuffled and compared.
    """
    rows = feeds.withColumn("_hash", F.xxhash64(label, *config.FEED_COLUMNS))
    repeated = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (
        flag_candidates(rows, repeated)
        .where("_candidate")
        .groupBy(label, *config.FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _stripped(column: str):
    """The value without leading and trailing white space of any kind."""
    return F.regexp_replace(F.col(column), r"^\s+|\s+$", "")


def zone_lookup_check(zones: DataFrame) -> DataFrame:
    """One row per lookup id and problem found with it."""
    key = F.col("LocationID").try_cast("bigint").alias("LocationID")
    z = zones.select(key, "Zone")
    per_id = z.groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("Zone").isNull()).alias("_null"),
        F.count_if(_stripped("Zone") == "").alias("_blank"),
        F.count_if(F.upper(_stripped("Zone")) == "N/A").alias("_placeholder"),
    )
    named = z.where(F.col("Zone").isNotNull() & (_stripped("Zone") != ""))
    shared_names = (
        named.groupBy("Zone").agg(F.count_distinct("LocationID").alias("_ids")).where(F.col("_ids") >= 2)
    )
    shared_ids = named.join(shared_names, "Zone", "left_semi").select("LocationID").distinct().withColumn("_shared", F.lit(1))
    flagged = per_id.join(shared_ids, "LocationID", "left")
    issues = F.array(
        F.when(F.col("row_count") > 1, F.lit("repeated_id")),
        F.when(F.col("_null") > 0, F.lit("null_zone")),
        F.when(F.col("_blank") > 0, F.lit("blank_zone")),
        F.when(F.col("_placeholder") > 0, F.lit("placeholder_zone")),
        F.when(F.col("_shared").isNotNull(), F.lit("shared_zone")),
    )
    return flagged.select("LocationID", F.explode(issues).alias("issue"), "row_count").where(
        F.col("issue").isNotNull()
    )


def unmatched_location_ids(unified: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff ids with no lookup row, with trip counts per fleet.

    Trips are first counted per (role, id, fleet) with partial aggregation;
    only those few rows meet the broadcast lookup ids in an anti-join.
    """
    roles = unified.select(
        "taxi_type",
        F.expr("stack(2, 'pickup', PULocationID, 'dropoff', DOLocationID) AS (role, location_id)"),
    )
    counts = roles.groupBy("role", "location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("taxi_type") == config.YELLOW).alias("yellow_trips"),
        F.count_if(F.col("taxi_type") == config.GREEN).alias("green_trips"),
    )
    ids = (
        zones.select(F.col("LocationID").try_cast("bigint").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    )
    return counts.join(ids, counts["location_id"] == ids["_known"], "left_anti")


def out_of_period_trips(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per source and pickup date: raw pickups outside the reporting period."""
    labelled = [
        df.where(outside_period()).select(F.lit(name).alias("source"), "tpep_pickup_datetime")
        for name, df in feeds.items()
    ]
    rows = reduce(DataFrame.unionByName, labelled)
    return rows.groupBy("source", pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
    )


AMOUNT_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def amount_reconciliation(unified: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Trips whose total differs from the sum of its parts by more than a cent."""
    expected = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in AMOUNT_PARTS), F.lit(0.0))
    return (
        unified.withColumn("expected_total", expected)
        .withColumn("difference", F.col("total_amount") - F.col("expected_total"))
        .where(F.col("total_amount").isNotNull() & (F.abs(F.round("difference", 2)) > tolerance))
        .select("taxi_type", *config.FEED_COLUMNS, "expected_total", "difference")
    )


def _normal_form_udf():
    """A pandas UDF giving a zone name's normal form.

    The normal form is the name in Unicode NFC, case-folded, trimmed, with
    inner runs of white space collapsed to one space.  The function is built
    inside this one so the worker receives its code and does not need this
    package on its import path.
    """

    def normal(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(name):
            if name is None:
                return None
            return " ".join(ud.normalize("NFC", name).casefold().split())

        return names.map(one)

    return F.pandas_udf(normal, T.StringType())


def near_duplicate_zone_names(zones: DataFrame) -> DataFrame:
    """Pairs of lookup ids whose names differ only in case or white space.

    The normal form needs Unicode normalisation, which Spark lacks, so it is
    an Arrow-batched pandas function over the distinct names.  Pairs are then
    found with an equi-join on the normal form; groups are a handful of
    spellings of one name.
    """
    named = (
        zones.select(F.col("LocationID").try_cast("bigint").alias("id"), F.col("Zone").alias("zone"))
        .where(F.col("zone").isNotNull() & F.col("id").isNotNull())
        .distinct()
        .withColumn("normal_form", _normal_form_udf()("zone"))
    )
    a = named.select(F.col("id").alias("id_a"), F.col("zone").alias("zone_a"), "normal_form")
    b = named.select(F.col("id").alias("id_b"), F.col("zone").alias("zone_b"), "normal_form")
    pairs = a.join(b, "normal_form").where((F.col("id_a") < F.col("id_b")) & (F.col("zone_a") != F.col("zone_b")))
    return pairs.select("id_a", "id_b", "zone_a", "zone_b", "normal_form").distinct()


def enrichment_audit(unified: DataFrame, zones: DataFrame) -> DataFrame:
    """Per fleet: how raw rows become rows of the enriched trip dataset.

    raw_rows, valid_trips (rows passing every rule), enriched_rows (valid trips
    times their pickup and dropoff lookup matches, at least one each),
    lookup_extra_rows (enriched_rows minus valid_trips, added by repeated
    lookup rows) and the enriched rows left without a pickup or dropoff zone
    name.  One pass over the feeds: lookup match counts per id are a small
    broadcast table (one row per lookup id).
    """
    per_id = zones.select(F.col("LocationID").try_cast("bigint").alias("_id"), "Zone").where(F.col("_id").isNotNull())
    matches = (
        per_id.groupBy("_id").agg(
            F.count(F.lit(1)).alias("_matches"), F.count_if(F.col("Zone").isNotNull()).alias("_named")
        )
    )
    pu = matches.select(F.col("_id").alias("_pu"), F.col("_matches").alias("_pu_m"), F.col("_named").alias("_pu_named"))
    do = matches.select(F.col("_id").alias("_do"), F.col("_matches").alias("_do_m"), F.col("_named").alias("_do_named"))
    broken = validity_checks("duration_min")
    rows = (
        unified.withColumn("duration_min", duration_minutes())
        .withColumn("_valid", ~(broken["distance"] | broken["fare"] | broken["duration"]))
        .join(pu, F.col("PULocationID") == F.col("_pu"), "left")
        .join(do, F.col("DOLocationID") == F.col("_do"), "left")
    )
    pu_rows = F.greatest(F.coalesce("_pu_m", F.lit(0)), F.lit(1))
    do_rows = F.greatest(F.coalesce("_do_m", F.lit(0)), F.lit(1))
    pu_unnamed = pu_rows - F.coalesce("_pu_named", F.lit(0))
    do_unnamed = do_rows - F.coalesce("_do_named", F.lit(0))
    valid = F.col("_valid")

    def over_valid(value):
        return F.sum(F.when(valid, value).otherwise(0)).cast("bigint")

    return rows.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("valid_trips"),
        over_valid(pu_rows * do_rows).alias("enriched_rows"),
        (over_valid(pu_rows * do_rows) - F.count_if(valid)).alias("lookup_extra_rows"),
        over_valid(pu_unnamed * do_rows).alias("rows_without_pickup_zone"),
        over_valid(pu_rows * do_unnamed).alias("rows_without_dropoff_zone"),
    )
