WITH new_rows AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee FROM yellow_late EXCEPT SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee FROM yellow_trips
), timed_new AS (
    SELECT n.*, 'yellow' AS taxi_type, (epoch(date_trunc('second', tpep_dropoff_datetime))
            - epoch(date_trunc('second', tpep_pickup_datetime))) / CAST(60 AS DOUBLE) AS duration_min
    FROM new_rows n
), valid_new AS (
    SELECT * FROM timed_new
    WHERE trip_distance >= CAST(0.1 AS DOUBLE) AND fare_amount >= CAST(2.0 AS DOUBLE) AND duration_min >= CAST(1.0 AS DOUBLE)
)
SELECT * FROM enriched_table
UNION ALL
SELECT v.DOLocationID, v.PULocationID, v.VendorID, v.tpep_pickup_datetime, v.tpep_dropoff_datetime, v.passenger_count,
       v.trip_distance, v.RatecodeID, v.store_and_fwd_flag, v.payment_type, v.fare_amount, v.extra, v.mta_tax,
       v.tip_amount, v.tolls_amount, v.improvement_surcharge, v.total_amount, v.congestion_surcharge, v.airport_fee,
       v.taxi_type, v.duration_min, CAST(hour(v.tpep_pickup_datetime) AS INTEGER),
       strftime(v.tpep_pickup_datetime, '%a'), pz.zone_name, dz.zone_name
FROM valid_new v
LEFT JOIN zone_keys pz ON v.PULocationID = pz.zone_key
LEFT JOIN zone_keys dz ON v.DOLocationID = dz.zone_key
