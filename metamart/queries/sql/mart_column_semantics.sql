SELECT datasource, table_id AS unique_id, column_name, role AS semantic_role, name AS semantic_name,
    member_type AS semantic_type, agg, description
FROM members
