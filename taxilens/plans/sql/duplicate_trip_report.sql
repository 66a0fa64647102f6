WITH s AS (
    SELECT 'yellow_trips' AS source, * FROM yellow_trips
    UNION ALL BY NAME SELECT 'green_trips' AS source, * FROM green_trips
    UNION ALL BY NAME SELECT 'yellow_late' AS source, * FROM yellow_late
)
SELECT source, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, count(*) AS copies
FROM s
GROUP BY ALL
HAVING count(*) > 1
