SELECT z.Borough AS pickup_borough, count(*) AS trips, sum(v.total_amount) AS revenue,
       avg(v.trip_distance) AS avg_trip_distance,
       count(*) FILTER (WHERE v.taxi_type = 'yellow') / count(*) AS yellow_share
FROM valid v
LEFT JOIN taxi_zones z ON v.PULocationID = TRY_CAST(z.LocationID AS BIGINT)
GROUP BY z.Borough
