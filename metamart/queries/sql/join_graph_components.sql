WITH RECURSIVE
uses AS (SELECT DISTINCT [datasource, table_id] AS owner, name FROM entities WHERE table_id IS NOT NULL),
reached AS (
    SELECT owner AS origin, name FROM uses
    UNION
    SELECT origin, b.name FROM reached JOIN uses AS a USING (name) JOIN uses AS b USING (owner)
)
SELECT origin[1] AS datasource, origin[2] AS unique_id, min(owner)[1] AS component_datasource,
    min(owner)[2] AS component_unique_id, count(DISTINCT owner) AS table_count,
    count(DISTINCT owner[1]) AS datasource_count
FROM reached JOIN uses USING (name) GROUP BY origin
