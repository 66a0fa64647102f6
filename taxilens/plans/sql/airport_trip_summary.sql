WITH a AS (
    SELECT DISTINCT TRY_CAST(LocationID AS BIGINT) AS id FROM taxi_zones WHERE service_zone = 'Airports'
), d AS (
    SELECT v.*,
           CASE WHEN v.PULocationID IN (SELECT id FROM a) AND v.DOLocationID IN (SELECT id FROM a) THEN 'within_airport'
                WHEN v.PULocationID IN (SELECT id FROM a) THEN 'from_airport'
                WHEN v.DOLocationID IN (SELECT id FROM a) THEN 'to_airport' END AS direction
    FROM valid v
)
SELECT direction, taxi_type, count(*) AS trips, avg(fare_amount) AS avg_fare, avg(tolls_amount) AS avg_tolls,
       sum(airport_fee) AS airport_fees
FROM d WHERE direction IS NOT NULL
GROUP BY ALL
