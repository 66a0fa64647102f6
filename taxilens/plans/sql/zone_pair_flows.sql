SELECT tpep_pickup_zone, tpep_dropoff_zone, count(*) AS trips, avg(trip_distance) AS avg_trip_distance,
       avg(duration_min) AS avg_duration_min, sum(total_amount) AS revenue
FROM enriched_table
GROUP BY ALL
