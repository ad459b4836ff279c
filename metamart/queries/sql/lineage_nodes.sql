WITH vertices AS (
    SELECT datasource, unique_id, 'node' AS kind, resource_type, name FROM nodes
    UNION ALL SELECT datasource, unique_id, 'source', NULL, item ->> 'name' FROM sources
    UNION ALL SELECT datasource, unnest([child_id, parent_id]), 'unknown', NULL, NULL FROM lineage
)
SELECT *,
    (SELECT count(*) FROM lineage AS e WHERE e.datasource = v.datasource AND child_id = unique_id) AS parent_count,
    (SELECT count(*) FROM lineage AS e WHERE e.datasource = v.datasource AND parent_id = unique_id) AS child_count
FROM vertices AS v
QUALIFY row_number() OVER (PARTITION BY datasource, unique_id ORDER BY kind) = 1
