SELECT DISTINCT TRY_CAST(LocationID AS BIGINT) AS LocationID, Borough, Zone, service_zone FROM taxi_zones
