WITH new_rows AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee FROM yellow_late EXCEPT SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee FROM yellow_trips
), added AS (
    SELECT n.*, (epoch(date_trunc('second', tpep_dropoff_datetime))
            - epoch(date_trunc('second', tpep_pickup_datetime))) / CAST(60 AS DOUBLE) AS duration_min
    FROM new_rows n
), added_valid AS (
    SELECT a.PULocationID, a.DOLocationID, a.total_amount FROM added a
    WHERE trip_distance >= CAST(0.1 AS DOUBLE) AND fare_amount >= CAST(2.0 AS DOUBLE) AND duration_min >= CAST(1.0 AS DOUBLE)
), all_rows AS (
    SELECT tpep_pickup_zone, total_amount, false AS is_new FROM enriched_table
    UNION ALL
    SELECT pz.zone_name, a.total_amount, true FROM added_valid a
    LEFT JOIN zone_keys pz ON a.PULocationID = pz.zone_key
    LEFT JOIN zone_keys dz ON a.DOLocationID = dz.zone_key
)
SELECT tpep_pickup_zone,
       count(*) FILTER (WHERE NOT is_new) AS trips_before,
       count(*) AS trips_after,
       count(*) FILTER (WHERE is_new) AS trip_change,
       sum(total_amount) FILTER (WHERE NOT is_new) AS revenue_before,
       sum(total_amount) AS revenue_after
FROM all_rows GROUP BY tpep_pickup_zone
