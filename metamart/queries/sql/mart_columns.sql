SELECT datasource, unique_id, name AS table_name, column_name, column_index, title, description, data_type,
    json_normalize(spec -> 'meta')::VARCHAR AS meta_json,
    json_normalize(spec -> 'constraints')::VARCHAR AS constraints_json,
    true AS nullable
FROM resolved_columns
