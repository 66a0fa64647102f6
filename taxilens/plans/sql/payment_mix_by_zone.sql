SELECT tpep_pickup_zone,
       count(*) AS trips,
       count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share,
       count(*) FILTER (WHERE payment_type = 2) / count(*) AS cash_share,
       count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (1, 2)) / count(*) AS other_share
FROM enriched_table
GROUP BY tpep_pickup_zone
