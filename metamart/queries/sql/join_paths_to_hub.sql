WITH RECURSIVE
uses AS (SELECT DISTINCT [datasource, table_id] AS owner, name FROM entities WHERE table_id IS NOT NULL),
hub AS (SELECT name FROM uses GROUP BY name ORDER BY count(*) DESC, name LIMIT 1),
steps AS (SELECT a.owner, name, b.owner AS neighbour FROM uses AS a JOIN uses AS b USING (name)),
reached (owner, hops) USING KEY (owner) AS (
    SELECT owner, 0 FROM uses JOIN hub USING (name)
    UNION ALL
    SELECT DISTINCT neighbour, reached.hops + 1
    FROM reached JOIN steps USING (owner) ANTI JOIN recurring.reached AS seen ON seen.owner = neighbour
),
first_joins AS (
    SELECT s.owner, min([name, neighbour[1], neighbour[2]]) AS way
    FROM steps AS s JOIN reached AS a ON a.owner = s.owner JOIN reached AS b ON b.owner = neighbour
    WHERE b.hops = a.hops - 1 GROUP BY ALL
)
SELECT owner[1] AS datasource, owner[2] AS unique_id, (FROM hub) AS hub_entity, hops, way[1] AS via_entity,
    way[2] AS next_datasource, way[3] AS next_unique_id
FROM (SELECT DISTINCT owner FROM uses) LEFT JOIN reached USING (owner) LEFT JOIN first_joins USING (owner)
