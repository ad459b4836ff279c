WITH frequencies AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS df, sum(tf) OVER (PARTITION BY datasource, unique_id) AS len,
        sum(tf) OVER () AS all_tokens, (SELECT count(*) FROM nodes WHERE is_table) AS n
    FROM (
        SELECT datasource, unique_id, token, count(*)::DOUBLE AS tf
        FROM tokens WHERE entry_type != 'phrase' GROUP BY ALL
    )
),
scores AS (
    SELECT phrase_id, datasource, unique_id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len * n / all_tokens))) AS score
    FROM (SELECT DISTINCT phrase_id, token FROM tokens WHERE entry_type = 'phrase') JOIN frequencies USING (token)
    GROUP BY ALL
)
SELECT phrase_id,
    row_number() OVER (PARTITION BY phrase_id ORDER BY round(score, 6) DESC, datasource, unique_id)::INTEGER AS rank,
    datasource, unique_id, score
FROM scores QUALIFY rank <= 10
