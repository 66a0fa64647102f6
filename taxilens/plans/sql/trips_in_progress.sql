WITH event AS (
    SELECT taxi_type, tpep_pickup_datetime AS moment, 1 AS change FROM valid
    UNION ALL SELECT taxi_type, tpep_dropoff_datetime, -1 FROM valid
    UNION ALL SELECT taxi_type, date_trunc('day', tpep_pickup_datetime), 0 FROM valid
), moments AS (
    SELECT taxi_type, moment, sum(sum(change)) OVER (PARTITION BY taxi_type ORDER BY moment) AS trips FROM event GROUP BY taxi_type, moment
), ranked AS (
    SELECT taxi_type, CAST(moment AS DATE) AS pickup_date, CAST(trips AS BIGINT) AS peak_trips, moment AS peak_at,
           row_number() OVER (PARTITION BY taxi_type, CAST(moment AS DATE) ORDER BY trips DESC, moment) AS place
    FROM moments
)
SELECT taxi_type, pickup_date, peak_trips, peak_at
FROM ranked SEMI JOIN (SELECT taxi_type, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM valid) USING (taxi_type, pickup_date)
WHERE place = 1
