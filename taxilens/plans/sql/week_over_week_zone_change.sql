WITH w AS (
    SELECT tpep_pickup_zone, CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week_start, count(*) AS trips
    FROM enriched_table
    GROUP BY ALL
)
SELECT cur.tpep_pickup_zone, cur.week_start, cur.trips,
       coalesce(prev.trips, 0) AS prev_week_trips,
       cur.trips - coalesce(prev.trips, 0) AS change
FROM w cur
LEFT JOIN w prev
  ON cur.tpep_pickup_zone IS NOT DISTINCT FROM prev.tpep_pickup_zone
 AND prev.week_start = cur.week_start - INTERVAL 7 DAY
