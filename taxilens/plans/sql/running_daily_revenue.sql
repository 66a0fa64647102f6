WITH d AS (
    SELECT taxi_type, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           coalesce(sum(total_amount), 0) AS revenue
    FROM enriched_table
    GROUP BY ALL
)
SELECT taxi_type, pickup_date, revenue,
       sum(revenue) OVER (PARTITION BY taxi_type ORDER BY pickup_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM d
