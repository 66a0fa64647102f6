SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
FROM enriched_table GROUP BY ALL
