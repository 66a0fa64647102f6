WITH RECURSIVE edges AS (
    SELECT DISTINCT PULocationID AS src, DOLocationID AS dst
    FROM valid
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), node_count AS (
    SELECT count(*) AS n FROM (
        SELECT PULocationID AS node FROM valid WHERE PULocationID IS NOT NULL
        UNION SELECT DOLocationID FROM valid WHERE DOLocationID IS NOT NULL
    )
), reach(node, hops) AS (
    SELECT node, 0 FROM (
        SELECT PULocationID AS node FROM valid WHERE PULocationID = 140
        UNION SELECT DOLocationID FROM valid WHERE DOLocationID = 140
    )
    UNION
    SELECT e.dst, r.hops + 1
    FROM reach r JOIN edges e ON e.src = r.node
    WHERE r.hops < (SELECT n FROM node_count)
)
SELECT node AS location_id, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY node
