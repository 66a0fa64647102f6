WITH z AS (
    SELECT tpep_pickup_zone, sum(total_amount) AS revenue, count(*) AS trips
    FROM enriched_table
    WHERE tpep_pickup_zone IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT *, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM z
)
SELECT revenue_rank, tpep_pickup_zone, revenue, trips FROM r WHERE revenue_rank <= 10
