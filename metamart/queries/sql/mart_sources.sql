SELECT datasource, unique_id, item ->> 'source_name' AS source_name, item ->> 'name' AS name,
    item ->> 'schema' AS schema_name, item ->> 'database' AS database, item ->> 'description' AS description,
    item ->> 'identifier' AS identifier, item ->> 'loader' AS loader,
    json_normalize(item -> 'meta')::VARCHAR AS meta_json, json_normalize(item -> 'tags')::VARCHAR AS tags_json
FROM sources
