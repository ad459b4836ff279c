SELECT datasource, semantic_model_id AS semantic_model_unique_id, table_id AS table_unique_id, name AS entity_name,
    member_type AS entity_type, expr, description
FROM members WHERE role = 'entity'
