SELECT name AS entity_name, count(*) AS entity_count, count(*) FILTER (member_type = 'primary') AS primary_count,
    count(DISTINCT (datasource, table_id)) AS table_count, count(DISTINCT datasource) AS datasource_count,
    (SELECT count(*) FROM links WHERE here.name = e.name) AS link_count
FROM entities AS e GROUP BY name
