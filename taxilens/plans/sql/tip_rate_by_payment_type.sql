SELECT taxi_type, payment_type, count(*) AS trips,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share,
       avg(CASE WHEN tip_amount IS NOT NULL AND fare_amount > 0 THEN tip_amount / fare_amount END) AS avg_tip_fraction
FROM enriched_table
GROUP BY ALL
