WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY datasource, unique_id) AS width
    FROM (SELECT DISTINCT datasource, unique_id, folded_name FROM declared WHERE is_table) QUALIFY width >= 4
)
SELECT a.datasource AS left_datasource, a.unique_id AS left_unique_id, b.datasource AS right_datasource,
    b.unique_id AS right_unique_id, count(*) AS shared_columns, min(a.width + b.width) - count(*) AS all_columns
FROM uses AS a JOIN uses AS b USING (folded_name)
WHERE a.datasource < b.datasource
GROUP BY ALL HAVING 10 * shared_columns >= 7 * all_columns
