WITH d AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
           store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
           count(*) AS copies
    FROM yellow_late
    GROUP BY ALL
), s AS (
    SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
           store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, true AS stored
    FROM yellow_trips
), j AS (
    SELECT d.*, coalesce(s.stored, false) AS stored
    FROM d LEFT JOIN s ON
        d.VendorID IS NOT DISTINCT FROM s.VendorID AND d.tpep_pickup_datetime IS NOT DISTINCT FROM s.tpep_pickup_datetime
        AND d.tpep_dropoff_datetime IS NOT DISTINCT FROM s.tpep_dropoff_datetime
        AND d.passenger_count IS NOT DISTINCT FROM s.passenger_count AND d.trip_distance IS NOT DISTINCT FROM s.trip_distance
        AND d.RatecodeID IS NOT DISTINCT FROM s.RatecodeID AND d.store_and_fwd_flag IS NOT DISTINCT FROM s.store_and_fwd_flag
        AND d.PULocationID IS NOT DISTINCT FROM s.PULocationID AND d.DOLocationID IS NOT DISTINCT FROM s.DOLocationID
        AND d.payment_type IS NOT DISTINCT FROM s.payment_type AND d.fare_amount IS NOT DISTINCT FROM s.fare_amount
        AND d.extra IS NOT DISTINCT FROM s.extra AND d.mta_tax IS NOT DISTINCT FROM s.mta_tax
        AND d.tip_amount IS NOT DISTINCT FROM s.tip_amount AND d.tolls_amount IS NOT DISTINCT FROM s.tolls_amount
        AND d.improvement_surcharge IS NOT DISTINCT FROM s.improvement_surcharge
        AND d.total_amount IS NOT DISTINCT FROM s.total_amount
        AND d.congestion_surcharge IS NOT DISTINCT FROM s.congestion_surcharge
        AND d.airport_fee IS NOT DISTINCT FROM s.airport_fee
)
SELECT 'yellow_late' AS source,
       sum(copies) AS rows,
       count(*) AS distinct_rows,
       coalesce(sum(copies) FILTER (WHERE stored), 0) AS resent_rows,
       count(*) FILTER (WHERE NOT stored) AS new_distinct_rows,
       sum(copies) - count(*) AS repeats_in_delivery,
       min(tpep_pickup_datetime) AS min_pickup,
       max(tpep_pickup_datetime) AS max_pickup,
       coalesce(sum(copies) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'), 0) AS pickups_before_period
FROM j
