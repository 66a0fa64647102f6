SELECT 'raw_trips' AS table_name, (SELECT count(*) FROM enriched_table) AS row_count
UNION ALL SELECT 'zone_summary', (SELECT count(DISTINCT coalesce(tpep_pickup_zone, chr(0) || 'null')) FROM enriched_table)
UNION ALL SELECT 'zone_days_summary', (SELECT count(DISTINCT pickup_day_of_week) FROM enriched_table)
