WITH borough AS (
    SELECT TRY_CAST(LocationID AS BIGINT) AS id, min(Borough) AS name FROM taxi_zones GROUP BY 1
), trip AS (
    SELECT v.*, date_trunc('hour', tpep_pickup_datetime) AS at_hour, CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS at_date,
           p.name AS pickup_borough, d.name AS dropoff_borough
    FROM (SELECT DISTINCT * FROM valid) v LEFT JOIN borough p ON PULocationID = p.id LEFT JOIN borough d ON DOLocationID = d.id
), first_level AS (
    SELECT *, count(*) OVER (PARTITION BY at_hour, PULocationID, DOLocationID) >= 10 AS first FROM trip
), second_level AS (
    SELECT *, NOT first AND count(*) OVER (PARTITION BY first, at_date, PULocationID, DOLocationID) >= 10 AS second FROM first_level
), third_level AS (
    SELECT *, count(*) OVER (PARTITION BY first OR second, at_date, pickup_borough, dropoff_borough) >= 10 AS third FROM second_level
), leveled AS (
    SELECT *, CASE WHEN first THEN 1 WHEN second THEN 2 WHEN third THEN 3 ELSE 4 END AS level FROM third_level
)
SELECT level, CASE level WHEN 1 THEN at_hour ELSE at_date END AS pickup_from,
       CASE WHEN level < 3 THEN PULocationID END AS pickup_location_id, CASE WHEN level < 3 THEN DOLocationID END AS dropoff_location_id,
       CASE WHEN level = 3 THEN pickup_borough END AS pickup_borough, CASE WHEN level = 3 THEN dropoff_borough END AS dropoff_borough,
       count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM leveled WHERE level < 4 GROUP BY ALL
UNION ALL
SELECT 4, NULL, NULL, NULL, NULL, NULL, count(*), NULL FROM leveled WHERE level = 4
