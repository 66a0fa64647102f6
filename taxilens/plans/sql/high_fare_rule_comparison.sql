WITH f AS (
    SELECT tpep_pickup_zone,
           coalesce(fare_amount > 30, false) AS fh,
           coalesce(total_amount > 30, false) AS th
    FROM enriched_table
)
SELECT tpep_pickup_zone, count(*) AS trips,
       count(*) FILTER (WHERE fh AND th) AS both_high,
       count(*) FILTER (WHERE fh AND NOT th) AS fare_only,
       count(*) FILTER (WHERE NOT fh AND th) AS total_only,
       count(*) FILTER (WHERE NOT fh AND NOT th) AS neither
FROM f
GROUP BY tpep_pickup_zone
