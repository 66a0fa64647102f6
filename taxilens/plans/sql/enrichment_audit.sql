WITH raw AS (
    SELECT taxi_type, count(*) AS raw_rows FROM unified GROUP BY taxi_type
), v AS (
    SELECT taxi_type, count(*) AS valid_trips FROM valid GROUP BY taxi_type
), e AS (
    SELECT taxi_type, count(*) AS enriched_rows,
           count(*) FILTER (WHERE tpep_pickup_zone IS NULL) AS rows_without_pickup_zone,
           count(*) FILTER (WHERE tpep_dropoff_zone IS NULL) AS rows_without_dropoff_zone
    FROM enriched_table GROUP BY taxi_type
)
SELECT raw.taxi_type, raw_rows, coalesce(valid_trips, 0) AS valid_trips, coalesce(enriched_rows, 0) AS enriched_rows,
       coalesce(enriched_rows, 0) - coalesce(valid_trips, 0) AS lookup_extra_rows,
       coalesce(rows_without_pickup_zone, 0) AS rows_without_pickup_zone,
       coalesce(rows_without_dropoff_zone, 0) AS rows_without_dropoff_zone
FROM raw LEFT JOIN v ON raw.taxi_type = v.taxi_type LEFT JOIN e ON raw.taxi_type = e.taxi_type
