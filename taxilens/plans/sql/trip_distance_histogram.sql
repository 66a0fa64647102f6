WITH b AS (
    SELECT taxi_type,
           CASE WHEN trip_distance < 50 THEN CAST(floor(trip_distance) AS INTEGER) ELSE 50 END AS bucket
    FROM enriched_table
)
SELECT taxi_type, bucket, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS share
FROM b
GROUP BY taxi_type, bucket
