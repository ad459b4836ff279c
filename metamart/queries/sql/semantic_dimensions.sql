SELECT datasource, semantic_model_id AS semantic_model_unique_id, table_id AS table_unique_id, name AS dimension_name,
    member_type AS dimension_type, expr, description
FROM members WHERE role = 'dimension'
