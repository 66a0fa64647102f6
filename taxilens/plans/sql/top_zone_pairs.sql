WITH p AS (
    SELECT tpep_pickup_zone, tpep_dropoff_zone, count(*) AS trips, avg(duration_min) AS avg_duration_min
    FROM enriched_table
    WHERE tpep_pickup_zone IS NOT NULL AND tpep_dropoff_zone IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT *, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS pair_rank FROM p
)
SELECT pair_rank, tpep_pickup_zone, tpep_dropoff_zone, trips, avg_duration_min
FROM r WHERE pair_rank <= 20
