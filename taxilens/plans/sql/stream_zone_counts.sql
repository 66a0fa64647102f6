SELECT tpep_pickup_zone, taxi_type, count(*) AS trips, sum(total_amount) AS revenue
FROM enriched_table GROUP BY ALL
