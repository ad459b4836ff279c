SELECT unique_id || '/' || column_name AS id, datasource, unique_id, name AS table_name, column_name, title,
    coalesce(description, '') AS description, data_type, column_index
FROM resolved_columns WHERE is_model
QUALIFY row_number() OVER (PARTITION BY id ORDER BY datasource DESC, column_index DESC, unique_id DESC) = 1
