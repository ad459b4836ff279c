WITH RECURSIVE
size AS (SELECT count(*)::DOUBLE AS n FROM registered),
shares AS (SELECT reader, upstream, 1 / count(*) OVER (PARTITION BY reader) AS part FROM readers),
scores AS (
    SELECT 0 AS step, datasource, 1 / n AS score FROM registered, size
    UNION ALL
    SELECT step + 1, datasource, 0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(unspent, 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT upstream, sum(score * part) AS received FROM scores JOIN shares ON reader = datasource GROUP BY ALL
    ) ON upstream = datasource,
        (SELECT sum(score) AS unspent FROM scores ANTI JOIN shares ON reader = datasource),
        size
    WHERE step < 20
)
SELECT datasource, score, (SELECT count(*) FROM readers WHERE upstream = datasource) AS reader_count
FROM scores WHERE step = 20
