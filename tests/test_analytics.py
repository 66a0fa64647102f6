"""Clusters, forecasts and anomaly scores: shapes and invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxilens.operators.prepare import valid_trips
from taxilens.plans import jobs
from taxilens.sources.feeds import TripData
from tests.support import data_dir


def test_zone_clusters(spark):
    folder = data_dir("sf0.001")
    clusters = jobs.zone_clusters(spark, folder)
    zones = jobs.zone_summary(spark, folder)
    assert clusters.count() == zones.count()
    assert clusters.agg(F.min("cluster"), F.max("cluster")).first() == (0, 5)


def test_demand_forecast(spark):
    folder = data_dir("sf0.01")
    forecast = jobs.zone_demand_forecast(spark, folder)
    per_zone = forecast.groupBy("tpep_pickup_zone").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_zone) == (168, 168)
    assert forecast.where(F.col("forecast_trips") < 0).count() == 0
    total = forecast.agg(F.sum("forecast_trips")).first()[0]
    trips = valid_trips(TripData(spark, folder).feeds()).where(
        (F.col("tpep_pickup_datetime") >= "2025-01-01") & (F.col("tpep_pickup_datetime") < "2025-04-01")
    )
    assert abs(total - trips.count() / 90 * 7) < 0.03 * total


def test_anomaly_scores(spark):
    folder = data_dir("odd")
    scores = jobs.trip_anomaly_scores(spark, folder)
    assert scores.count() == valid_trips(TripData(spark, folder).feeds()).count()
    assert scores.where(F.col("anomaly_score").isNull() | (F.col("anomaly_score") < 0)).count() == 0
    top = scores.orderBy(F.desc("anomaly_score")).first()
    typical = scores.approxQuantile("anomaly_score", [0.5], 0.001)[0]
    assert top["anomaly_score"] > typical
