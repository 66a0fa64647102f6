WITH h AS (
    SELECT tpep_pickup_zone, pickup_hour, count(*) AS hour_trips
    FROM enriched_table
    GROUP BY ALL
), r AS (
    SELECT *, sum(hour_trips) OVER (PARTITION BY tpep_pickup_zone) AS zone_trips,
           row_number() OVER (PARTITION BY tpep_pickup_zone ORDER BY hour_trips DESC, pickup_hour) AS n
    FROM h
)
SELECT tpep_pickup_zone, pickup_hour AS busiest_hour, hour_trips, zone_trips,
       hour_trips / zone_trips AS hour_share
FROM r WHERE n = 1
