SELECT tpep_pickup_zone, count(*) AS trips,
       count(DISTINCT DOLocationID) AS distinct_dropoff_ids,
       count(DISTINCT tpep_dropoff_zone) AS distinct_dropoff_zones
FROM enriched_table
GROUP BY tpep_pickup_zone
