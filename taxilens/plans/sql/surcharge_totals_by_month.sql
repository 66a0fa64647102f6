SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, taxi_type,
       count(*) AS trips, sum(extra) AS extra, sum(mta_tax) AS mta_tax, sum(tolls_amount) AS tolls_amount,
       sum(improvement_surcharge) AS improvement_surcharge, sum(congestion_surcharge) AS congestion_surcharge,
       sum(airport_fee) AS airport_fee
FROM enriched_table
GROUP BY ALL
