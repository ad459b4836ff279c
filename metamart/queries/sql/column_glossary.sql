WITH uses AS (
    SELECT folded_name, datasource,
        CASE WHEN regexp_matches(data_type, '[^ \t\r\n\x{A0}\x{3000}]')
            THEN translate(data_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS used_type,
        CASE WHEN regexp_matches(title, '[^ \t\r\n\x{A0}\x{3000}]') THEN title END AS used_title,
        count(used_type) OVER (PARTITION BY folded_name, used_type) AS type_uses,
        count(used_title) OVER (PARTITION BY folded_name, used_title) AS title_uses
    FROM resolved_columns WHERE is_model
)
SELECT folded_name AS column_name, count(*) AS column_count, count(DISTINCT datasource) AS datasource_count,
    count(DISTINCT used_type) AS type_count, first(used_type ORDER BY type_uses DESC, used_type) AS usual_type,
    first(used_title ORDER BY title_uses DESC, used_title) AS usual_title
FROM uses GROUP BY folded_name
