SELECT up.datasource, up.lower_id AS unique_id, min(up.upper_id) AS cycle_id, count(*) AS cycle_size
FROM paths AS up
JOIN paths AS back ON back.datasource = up.datasource AND back.lower_id = up.upper_id AND back.upper_id = up.lower_id
GROUP BY ALL
