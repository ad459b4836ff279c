WITH tested AS (
    SELECT DISTINCT e.datasource, parent_id AS unique_id, true AS has_test
    FROM lineage AS e JOIN nodes AS n ON n.datasource = e.datasource AND n.unique_id = child_id
    WHERE resource_type = 'test'
)
SELECT datasource, count(*) FILTER (resource_type = 'test') AS test_count, count(*) FILTER (is_model) AS model_count,
    count(*) FILTER (is_model AND has_test) AS tested_models,
    count(*) FILTER (is_table AND has_test IS NULL) AS untested_published,
    min(unique_id) FILTER (is_table AND has_test IS NULL) AS first_untested
FROM live LEFT JOIN nodes USING (datasource) LEFT JOIN tested USING (datasource, unique_id)
WHERE artifact = 'manifest' GROUP BY datasource
