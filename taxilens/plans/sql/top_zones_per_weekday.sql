WITH z AS (
    SELECT pickup_day_of_week, tpep_pickup_zone, count(*) AS trips
    FROM enriched_table
    WHERE tpep_pickup_zone IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY pickup_day_of_week ORDER BY trips DESC) AS INTEGER) AS zone_rank FROM z
)
SELECT pickup_day_of_week, zone_rank, tpep_pickup_zone, trips FROM r WHERE zone_rank <= 5
