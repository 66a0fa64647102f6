SELECT taxi_type, tpep_pickup_datetime, PULocationID, DOLocationID,
       CASE WHEN PULocationID IS NULL OR DOLocationID IS NULL THEN 0 ELSE count(*) OVER (
           PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime
           RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE FOLLOWING) - 1 END AS candidates
FROM valid
