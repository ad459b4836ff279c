WITH needed AS (
    SELECT p.datasource, upper_id AS unique_id
    FROM paths AS p JOIN nodes AS n ON n.datasource = p.datasource AND n.unique_id = lower_id WHERE is_table
)
SELECT datasource, unique_id, name, item ->> '$.config.materialized' AS materialized,
    (SELECT count(*) FROM lineage AS e WHERE e.datasource = n.datasource AND parent_id = n.unique_id) AS child_count
FROM nodes AS n ANTI JOIN needed USING (datasource, unique_id)
WHERE is_model AND NOT is_table
