SELECT pickup_zone, pickup_day_of_week,
       count(*) AS total_trips,
       count(*) FILTER (WHERE total_amount > 30) / count(*) AS high_fare_share
FROM enriched_file
GROUP BY pickup_zone, pickup_day_of_week
