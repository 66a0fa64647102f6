WITH named AS (
    SELECT DISTINCT TRY_CAST(LocationID AS BIGINT) AS id, Zone AS zone,
           trim(regexp_replace(lower(nfc_normalize(Zone)), '\s+', ' ', 'g')) AS normal_form
    FROM taxi_zones
    WHERE Zone IS NOT NULL AND TRY_CAST(LocationID AS BIGINT) IS NOT NULL
)
SELECT DISTINCT a.id AS id_a, b.id AS id_b, a.zone AS zone_a, b.zone AS zone_b, a.normal_form
FROM named a JOIN named b ON a.normal_form = b.normal_form
WHERE a.id < b.id AND a.zone <> b.zone
