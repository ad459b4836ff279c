SELECT datasource, unique_id, 'published' AS field, '' AS column_name, item ->> '$.meta.published' AS bad_value
FROM nodes
WHERE folded_flag NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
UNION ALL
SELECT datasource, unique_id, 'tags', '', item ->> '$.meta.tags'
FROM nodes WHERE is_table AND json_type(item, '$.meta.tags') NOT IN ('ARRAY', 'NULL')
UNION ALL
SELECT datasource, unique_id, 'index', column_name, index_text
FROM physical WHERE index_text IS NOT NULL AND catalog_index IS NULL
