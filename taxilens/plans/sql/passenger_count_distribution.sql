SELECT taxi_type, passenger_count, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS share,
       avg(total_amount) AS avg_total_amount
FROM enriched_table
GROUP BY taxi_type, passenger_count
