WITH collections AS (
    SELECT datasource, artifact, key AS collection, '' AS owner_id, type, 'OBJECT' AS proper
    FROM live, json_each(doc)
    WHERE key = 'nodes' OR (artifact = 'manifest' AND key IN ('sources', 'parent_map', 'semantic_models'))
    UNION ALL
    SELECT datasource, artifact, 'columns', unique_id, json_type(item, '$.columns'), 'OBJECT'
    FROM entries WHERE section = 'nodes'
    UNION ALL
    SELECT datasource, artifact, 'parents', unique_id, json_type(item), 'ARRAY'
    FROM entries WHERE artifact = 'manifest' AND section = 'parent_map'
    UNION ALL
    SELECT datasource, artifact, key, unique_id, type, 'ARRAY'
    FROM semantic_models, json_each(item) WHERE key IN ('entities', 'dimensions', 'measures')
)
SELECT datasource, artifact, collection, owner_id,
    CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(type)
        WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS found
FROM collections WHERE type NOT IN (proper, 'NULL')
