SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, taxi_type, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips, avg(trip_distance) AS avg_trip_distance
FROM enriched_table
GROUP BY ALL
