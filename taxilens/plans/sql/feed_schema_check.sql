WITH y AS (
    SELECT column_name, column_type, CAST(row_number() OVER () AS INTEGER) AS pos FROM (DESCRIBE yellow_trips)
), g AS (
    SELECT column_name, column_type, CAST(row_number() OVER () AS INTEGER) AS pos FROM (DESCRIBE green_trips)
), names AS (
    SELECT column_name FROM y UNION SELECT column_name FROM g
), spark_types AS (
    SELECT * FROM (VALUES ('BIGINT', 'bigint'), ('INTEGER', 'int'), ('DOUBLE', 'double'), ('FLOAT', 'float'),
                          ('VARCHAR', 'string'), ('TIMESTAMP', 'timestamp_ntz'), ('TIMESTAMP WITH TIME ZONE', 'timestamp'),
                          ('DATE', 'date'), ('BOOLEAN', 'boolean'), ('SMALLINT', 'smallint'), ('TINYINT', 'tinyint'))
           AS t(duck, spark)
)
SELECT n.column_name,
       yt.spark AS yellow_type,
       gt.spark AS green_type,
       y.pos AS yellow_position,
       g.pos AS green_position,
       CASE WHEN y.column_name IS NULL THEN 'missing_in_yellow'
            WHEN g.column_name IS NULL THEN 'missing_in_green'
            WHEN yt.spark = gt.spark THEN 'same'
            WHEN yt.spark IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double')
             AND gt.spark IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double') THEN 'widened'
            ELSE 'incompatible' END AS status
FROM names n
LEFT JOIN y ON n.column_name = y.column_name
LEFT JOIN g ON n.column_name = g.column_name
LEFT JOIN spark_types yt ON y.column_type = yt.duck
LEFT JOIN spark_types gt ON g.column_type = gt.duck
