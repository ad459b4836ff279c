SELECT here.datasource AS from_datasource, here.table_id AS from_unique_id, here.name AS entity_name,
    here.member_type AS from_type, here.expr AS from_column, there.datasource AS to_datasource,
    there.table_id AS to_unique_id, there.member_type AS to_type, there.expr AS to_column
FROM links
