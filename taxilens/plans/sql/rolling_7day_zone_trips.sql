WITH d AS (
    SELECT tpep_pickup_zone, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
    FROM enriched_table
    GROUP BY ALL
)
SELECT tpep_pickup_zone, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY tpep_pickup_zone ORDER BY pickup_date
                             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM d
