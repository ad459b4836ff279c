WITH asked AS (
    SELECT phrase_id, regexp_extract_all(
        translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t\r\n\x{A0}\x{3000}]+'
    ) AS words
    FROM search_phrases
),
hits AS (SELECT * FROM asked, search_entries WHERE list_bool_and([contains(folded_text, word) FOR word IN words]))
SELECT phrase_id, count(*) FILTER (entry_type = 'table') AS table_hits,
    count(*) FILTER (entry_type = 'column') AS column_hits, count(DISTINCT datasource) AS datasource_count,
    min(href) AS first_href
FROM search_phrases LEFT JOIN hits USING (phrase_id) GROUP BY phrase_id
