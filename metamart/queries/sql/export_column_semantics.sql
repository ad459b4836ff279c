SELECT id, datasource, table_id AS unique_id, column_name, role AS semantic_role, name AS semantic_name,
    member_type AS semantic_type, agg
FROM keyed_members
QUALIFY count(*) OVER (PARTITION BY id)
    = row_number() OVER (PARTITION BY id ORDER BY datasource, table_id, column_name, role, name, member_type, agg)
