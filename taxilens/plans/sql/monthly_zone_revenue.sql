SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, tpep_pickup_zone,
       count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM enriched_table
GROUP BY ALL
