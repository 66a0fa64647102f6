SELECT tpep_pickup_zone,
       count(*) FILTER (WHERE pickup_day_of_week = 'Mon') AS trips_mon,
       count(*) FILTER (WHERE pickup_day_of_week = 'Tue') AS trips_tue,
       count(*) FILTER (WHERE pickup_day_of_week = 'Wed') AS trips_wed,
       count(*) FILTER (WHERE pickup_day_of_week = 'Thu') AS trips_thu,
       count(*) FILTER (WHERE pickup_day_of_week = 'Fri') AS trips_fri,
       count(*) FILTER (WHERE pickup_day_of_week = 'Sat') AS trips_sat,
       count(*) FILTER (WHERE pickup_day_of_week = 'Sun') AS trips_sun
FROM enriched_table
GROUP BY tpep_pickup_zone
