WITH ids AS (
    SELECT DISTINCT TRY_CAST(LocationID AS BIGINT) AS id FROM taxi_zones
), c AS (
    SELECT taxi_type, count(*) AS rows,
           count(*) FILTER (WHERE NOT coalesce(trip_distance >= CAST(0.1 AS DOUBLE), false)) AS failed_distance,
           count(*) FILTER (WHERE NOT coalesce(fare_amount >= CAST(2.0 AS DOUBLE), false)) AS failed_fare,
           count(*) FILTER (WHERE NOT coalesce(duration_min >= CAST(1.0 AS DOUBLE), false)) AS failed_duration,
           count(*) FILTER (WHERE coalesce(trip_distance >= CAST(0.1 AS DOUBLE), false)
                              AND coalesce(fare_amount >= CAST(2.0 AS DOUBLE), false)
                              AND coalesce(duration_min >= CAST(1.0 AS DOUBLE), false)) AS kept,
           count(*) FILTER (WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)) AS unknown_pickup_zone,
           count(*) FILTER (WHERE total_amount < 0) AS negative_total,
           count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
                              OR tpep_pickup_datetime >= TIMESTAMP '2025-04-01 00:00:00') AS outside_period
    FROM timed
    GROUP BY taxi_type
), d AS (
    SELECT taxi_type, count(*) AS n FROM (SELECT DISTINCT * FROM unified) GROUP BY taxi_type
)
SELECT c.taxi_type, rows, failed_distance, failed_fare, failed_duration, kept, rows - d.n AS extra_copies,
       unknown_pickup_zone, negative_total, outside_period
FROM c JOIN d ON c.taxi_type = d.taxi_type
