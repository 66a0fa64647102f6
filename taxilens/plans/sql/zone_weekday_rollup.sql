SELECT CASE grouping(tpep_pickup_zone, pickup_day_of_week) WHEN 0 THEN 'zone_day' WHEN 1 THEN 'zone' ELSE 'all' END AS level,
       tpep_pickup_zone, pickup_day_of_week, count(*) AS trips, sum(total_amount) AS revenue
FROM enriched_table
GROUP BY ROLLUP (tpep_pickup_zone, pickup_day_of_week)
