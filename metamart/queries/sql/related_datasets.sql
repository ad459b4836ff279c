WITH uses AS (SELECT DISTINCT datasource, name FROM entities)
SELECT a.datasource,
    row_number() OVER (PARTITION BY a.datasource ORDER BY count(*) DESC, b.datasource)::INTEGER AS rank,
    b.datasource AS related_datasource, count(*) AS shared_entities, min(name) AS first_entity
FROM uses AS a JOIN uses AS b USING (name)
WHERE a.datasource != b.datasource
GROUP BY a.datasource, b.datasource QUALIFY rank <= 5
