WITH z AS (
    SELECT tpep_pickup_zone, count(*) AS trips FROM enriched_table GROUP BY ALL
), s AS (
    SELECT *, trips / sum(trips) OVER () AS share FROM z
)
SELECT tpep_pickup_zone, trips, share,
       CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS volume_rank,
       sum(share) OVER (ORDER BY trips DESC, tpep_pickup_zone ASC NULLS LAST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s
