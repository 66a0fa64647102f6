WITH z AS (
    SELECT TRY_CAST(LocationID AS BIGINT) AS LocationID, Zone FROM taxi_zones
), per_id AS (
    SELECT LocationID, count(*) AS row_count,
           count(*) FILTER (WHERE Zone IS NULL) AS n_null,
           count(*) FILTER (WHERE regexp_replace(Zone, '^\s+|\s+$', '', 'g') = '') AS n_blank,
           count(*) FILTER (WHERE upper(regexp_replace(Zone, '^\s+|\s+$', '', 'g')) = 'N/A') AS n_placeholder
    FROM z GROUP BY LocationID
), shared AS (
    SELECT DISTINCT LocationID FROM z
    WHERE Zone IN (
        SELECT Zone FROM z
        WHERE Zone IS NOT NULL AND regexp_replace(Zone, '^\s+|\s+$', '', 'g') <> ''
        GROUP BY Zone HAVING count(DISTINCT LocationID) >= 2
    )
)
SELECT LocationID, 'repeated_id' AS issue, row_count FROM per_id WHERE row_count > 1
UNION ALL SELECT LocationID, 'null_zone', row_count FROM per_id WHERE n_null > 0
UNION ALL SELECT LocationID, 'blank_zone', row_count FROM per_id WHERE n_blank > 0
UNION ALL SELECT LocationID, 'placeholder_zone', row_count FROM per_id WHERE n_placeholder > 0
UNION ALL SELECT p.LocationID, 'shared_zone', p.row_count FROM per_id p JOIN shared s ON p.LocationID = s.LocationID
