WITH s AS (
    SELECT 'yellow_trips' AS source, tpep_pickup_datetime FROM yellow_trips
    UNION ALL SELECT 'green_trips', tpep_pickup_datetime FROM green_trips
    UNION ALL SELECT 'yellow_late', tpep_pickup_datetime FROM yellow_late
)
SELECT source, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM s
WHERE tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2025-04-01 00:00:00'
GROUP BY ALL
