SELECT pickup_day_of_week, pickup_hour, count(*) AS trips, avg(duration_min) AS avg_duration_min,
       avg(fare_amount) AS avg_fare
FROM enriched_table
GROUP BY ALL
