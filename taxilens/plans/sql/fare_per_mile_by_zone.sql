SELECT tpep_pickup_zone, count(*) AS trips,
       avg(fare_amount / trip_distance) AS avg_fare_per_mile,
       avg(fare_amount / duration_min) AS avg_fare_per_minute
FROM enriched_table
GROUP BY tpep_pickup_zone
