SELECT 'zone_statistic' AS report, current_date AS run_date,
       (SELECT count(*) FROM (SELECT DISTINCT pickup_zone FROM enriched_file)) AS row_count
UNION ALL
SELECT 'zone_days_statstic', current_date,
       (SELECT count(*) FROM (SELECT DISTINCT pickup_zone, pickup_day_of_week FROM enriched_file))
