SELECT entry_type, datasource, item ->> 'schema' AS schema_name, name AS table_name,
    coalesce(item ->> '$.meta.title', '') AS table_title, column_name, description, search_text, href
FROM search_entries WHERE entry_type = 'column'
