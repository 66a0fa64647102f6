SELECT taxi_type, VendorID, count(*) AS trips, avg(fare_amount) AS avg_fare,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(*) AS store_and_forward_share,
       count(*) FILTER (WHERE passenger_count IS NULL) / count(*) AS missing_passenger_share
FROM enriched_table
GROUP BY ALL
