SELECT s.datasource, s.unique_id, count(*) FILTER (is_model) AS model_count,
    count(*) FILTER (is_table) AS published_count, count(*) FILTER (resource_type = 'test') AS test_count,
    coalesce(max(distance), 0) AS max_distance
FROM sources AS s
LEFT JOIN paths AS p ON p.datasource = s.datasource AND upper_id = s.unique_id AND lower_id != upper_id
LEFT JOIN nodes AS n ON n.datasource = s.datasource AND n.unique_id = lower_id
GROUP BY ALL
