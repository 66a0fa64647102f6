SELECT tpep_pickup_zone, count(*) AS trips,
       quantile_cont(fare_amount, 0.5) AS median_fare,
       quantile_cont(fare_amount, 0.9) AS p90_fare
FROM enriched_table
GROUP BY tpep_pickup_zone
