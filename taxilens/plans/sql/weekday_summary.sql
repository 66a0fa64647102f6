SELECT pickup_day_of_week,
       count(*) AS total_trips_per_day,
       avg(duration_min) AS avg_duration_per_zone,
       count(*) FILTER (WHERE fare_amount > 30) / count(*) AS high_fare_share
FROM enriched_table
GROUP BY pickup_day_of_week
