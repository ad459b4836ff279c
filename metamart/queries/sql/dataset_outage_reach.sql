WITH RECURSIVE
chains (dependent, datasource, distance) USING KEY (dependent, datasource) AS (
    SELECT reader, upstream, 1 FROM readers
    UNION ALL
    SELECT DISTINCT c.dependent, upstream, c.distance + 1
    FROM chains AS c JOIN readers ON reader = c.datasource
    ANTI JOIN recurring.chains AS seen ON seen.dependent = c.dependent AND seen.datasource = upstream
    WHERE upstream != c.dependent
),
published AS (SELECT datasource AS dependent, count(*) AS tables FROM nodes WHERE is_table GROUP BY ALL)
SELECT datasource, count(*) FILTER (distance = 1) AS direct_dependents, count(dependent) AS all_dependents,
    coalesce(max(distance), 0) AS max_distance, coalesce(sum(tables), 0)::BIGINT AS published_tables
FROM registered LEFT JOIN chains USING (datasource) LEFT JOIN published USING (dependent) GROUP BY ALL
