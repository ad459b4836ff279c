SELECT DISTINCT here.datasource AS from_datasource, here.table_id AS from_unique_id, here.expr AS from_column,
    here.name AS entity_name, there.datasource AS to_datasource, there.table_id AS to_unique_id,
    there.expr AS to_column, a.catalog_type AS from_data_type, b.catalog_type AS to_data_type,
    a.folded_type = b.folded_type AS types_match
FROM links
LEFT JOIN physical AS a
    ON a.datasource = here.datasource AND a.unique_id = here.table_id AND a.column_name = here.expr
LEFT JOIN physical AS b
    ON b.datasource = there.datasource AND b.unique_id = there.table_id AND b.column_name = there.expr
WHERE here.table_id IS NOT NULL AND there.table_id IS NOT NULL
    AND here.member_type = 'foreign' AND there.member_type IN ('primary', 'unique')
