SELECT PULocationID AS location_id, count(*) AS approx_trips
FROM unified
WHERE PULocationID IS NOT NULL
GROUP BY PULocationID
ORDER BY approx_trips DESC, location_id
LIMIT 10
