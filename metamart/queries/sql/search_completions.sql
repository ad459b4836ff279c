SELECT token[:letters] AS prefix,
    row_number() OVER (PARTITION BY prefix ORDER BY entry_count DESC, token)::INTEGER AS rank, token, entry_count
FROM token_counts JOIN range(1, 5) AS typed (letters) ON letters <= length(token)
WHERE token[1] BETWEEN 'a' AND 'z' QUALIFY rank <= 5
