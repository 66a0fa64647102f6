WITH e AS (
    SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
              + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
              + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) AS expected_total
    FROM unified
)
SELECT taxi_type, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, expected_total, total_amount - expected_total AS difference
FROM e
WHERE total_amount IS NOT NULL AND abs(round(total_amount - expected_total, 2)) > 0.01
