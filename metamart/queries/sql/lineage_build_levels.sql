WITH RECURSIVE
stuck AS (
    SELECT datasource, lower_id AS unique_id
    FROM paths SEMI JOIN (FROM paths WHERE lower_id = upper_id) USING (datasource, upper_id)
),
climbs AS (
    SELECT datasource, unique_id, unique_id AS child_id, 0 AS steps
    FROM nodes ANTI JOIN stuck USING (datasource, unique_id)
    UNION
    SELECT datasource, unique_id, parent_id, steps + 1 FROM climbs JOIN lineage USING (datasource, child_id)
)
SELECT datasource, unique_id, max(steps) AS build_level, max(steps) IS NULL AS blocked
FROM nodes LEFT JOIN climbs USING (datasource, unique_id) GROUP BY ALL
