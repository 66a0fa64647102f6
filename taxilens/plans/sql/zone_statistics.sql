SELECT pickup_zone,
       count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance,
       avg(total_amount) AS avg_total_amount,
       avg(tip_amount) AS avg_tip_amount,
       max(trip_distance) AS max_trip_distance,
       min(tip_amount) AS min_tip_amount,
       count(*) FILTER (WHERE taxi_type = 'yellow') / count(*) AS yellow_share,
       count(*) FILTER (WHERE taxi_type = 'green') / count(*) AS green_share
FROM enriched_file
GROUP BY pickup_zone
