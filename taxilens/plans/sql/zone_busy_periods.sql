WITH paused AS (
    SELECT PULocationID AS location_id, tpep_pickup_datetime AS moment,
           CASE WHEN tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS pause
    FROM valid WHERE PULocationID IS NOT NULL WINDOW w AS (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime)
), numbered AS (
    SELECT location_id, moment, sum(pause) OVER (PARTITION BY location_id ORDER BY moment) AS period FROM paused
)
SELECT location_id, min(moment) AS period_start, max(moment) AS period_end, count(*) AS trips FROM numbered GROUP BY location_id, period
