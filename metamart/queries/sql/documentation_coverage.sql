WITH models AS (
    SELECT datasource, count(*) AS model_count,
        count(*) FILTER (regexp_matches(item ->> 'description', '[^ \t\r\n\x{A0}\x{3000}]')) AS described_models
    FROM nodes WHERE is_model GROUP BY ALL
),
model_columns AS (
    SELECT datasource, count(*) AS column_count,
        count(*) FILTER (regexp_matches(description, '[^ \t\r\n\x{A0}\x{3000}]')) AS described_columns,
        count(*) FILTER (regexp_matches(title, '[^ \t\r\n\x{A0}\x{3000}]')) AS titled_columns
    FROM resolved_columns WHERE is_model GROUP BY ALL
)
SELECT datasource, coalesce(COLUMNS('_(count|models|columns)$'), 0), described_columns / column_count AS column_coverage
FROM live LEFT JOIN models USING (datasource) LEFT JOIN model_columns USING (datasource)
WHERE artifact = 'manifest'
