WITH r AS (
    SELECT *, list_filter([
        CASE WHEN coalesce(trip_distance >= CAST(0.1 AS DOUBLE), false) THEN NULL ELSE 'distance' END,
        CASE WHEN coalesce(fare_amount >= CAST(2.0 AS DOUBLE), false) THEN NULL ELSE 'fare' END,
        CASE WHEN coalesce(duration_min >= CAST(1.0 AS DOUBLE), false) THEN NULL ELSE 'duration' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
    FROM timed
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, taxi_type, duration_min, reject_reasons FROM r WHERE len(reject_reasons) > 0
