SELECT datasource, unique_id, item ->> 'name' AS name, table_id AS table_unique_id,
    item ->> '$.node_relation.alias' AS alias, item ->> '$.node_relation.schema_name' AS schema_name,
    item ->> '$.node_relation.database' AS database, item ->> 'description' AS description,
    json_normalize(item -> 'entities')::VARCHAR AS entities_json,
    json_normalize(item -> 'dimensions')::VARCHAR AS dimensions_json,
    json_normalize(item -> 'measures')::VARCHAR AS measures_json
FROM semantic_models
