SELECT serving_table, row_key, count(*) AS row_count, count(DISTINCT datasource) AS datasource_count,
    max(datasource) AS winning_datasource
FROM (
    SELECT 'catalog_nodes' AS serving_table, unique_id AS row_key, datasource FROM nodes WHERE is_model
    UNION ALL SELECT 'catalog_columns', unique_id || '/' || column_name, datasource FROM declared WHERE is_model
    UNION ALL SELECT 'catalog_column_semantics', id, datasource FROM keyed_members
)
GROUP BY ALL HAVING count(*) > 1
