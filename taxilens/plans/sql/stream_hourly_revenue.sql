SELECT taxi_type, date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS trips, sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare
FROM valid GROUP BY ALL
