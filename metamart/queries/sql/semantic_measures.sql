SELECT datasource, semantic_model_id AS semantic_model_unique_id, table_id AS table_unique_id, name AS measure_name,
    agg, expr, description
FROM members WHERE role = 'measure'
