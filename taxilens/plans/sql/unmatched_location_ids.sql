WITH ids AS (
    SELECT DISTINCT TRY_CAST(LocationID AS BIGINT) AS id FROM taxi_zones
), r AS (
    SELECT 'pickup' AS role, PULocationID AS location_id, taxi_type FROM unified
    UNION ALL
    SELECT 'dropoff' AS role, DOLocationID AS location_id, taxi_type FROM unified
)
SELECT role, location_id, count(*) AS trips,
       count(*) FILTER (WHERE taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (WHERE taxi_type = 'green') AS green_trips
FROM r
WHERE location_id IS NULL OR location_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)
GROUP BY ALL
