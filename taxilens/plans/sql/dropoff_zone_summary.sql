SELECT tpep_dropoff_zone,
       count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance,
       avg(total_amount) AS avg_total_amount,
       avg(tip_amount) AS avg_tip_amount,
       sum(total_amount) AS total_trip_amount,
       count(*) FILTER (WHERE taxi_type = 'yellow') / count(*) AS yellow_share,
       count(*) FILTER (WHERE taxi_type = 'green') / count(*) AS green_share
FROM enriched_table
GROUP BY tpep_dropoff_zone
