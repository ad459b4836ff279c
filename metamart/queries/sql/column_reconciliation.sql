WITH complete AS (SELECT datasource FROM live GROUP BY datasource HAVING count(*) = 2),
on_both_sides AS (
    SELECT datasource, unique_id, folded_name FROM declared
    INTERSECT SELECT datasource, unique_id, folded_name FROM physical
)
SELECT datasource, unique_id, column_name, spec ->> 'data_type' AS declared_type, catalog_type AS physical_type,
    CASE
        WHEN regexp_matches(declared_type, '[^ \t\r\n\x{A0}\x{3000}]')
            AND regexp_matches(physical_type, '[^ \t\r\n\x{A0}\x{3000}]')
            AND translate(declared_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') != folded_type
            THEN 'type_differs'
        WHEN declared.column_name = physical.column_name THEN 'ok'
        WHEN (datasource, unique_id, folded_name) IN (FROM on_both_sides) THEN 'case_differs'
        WHEN physical.column_name IS NULL THEN 'not_built'
        ELSE 'undeclared'
    END AS status
FROM declared FULL JOIN physical USING (datasource, unique_id, column_name, folded_name)
WHERE datasource IN (FROM complete)
