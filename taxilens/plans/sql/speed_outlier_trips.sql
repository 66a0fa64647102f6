SELECT taxi_type, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       trip_distance, duration_min, fare_amount, trip_distance / (duration_min / 60) AS avg_mph
FROM enriched_table
WHERE trip_distance / (duration_min / 60) > 80
