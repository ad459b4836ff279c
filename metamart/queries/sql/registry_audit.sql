WITH listings AS (SELECT datasource, count(*) AS listing_count FROM dataset_registry GROUP BY ALL),
traffic AS (
    SELECT datasource, count(*) AS upload_count, max(uploaded_at) AS last_uploaded_at
    FROM (
        SELECT datasource, uploaded_at FROM uploads
        UNION ALL SELECT datasource, uploaded_at FROM (SELECT DISTINCT * FROM descriptor_uploads)
    )
    GROUP BY ALL
),
names AS (
    SELECT *, translate(datasource, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM listings FULL JOIN traffic USING (datasource)
),
findings AS (
    SELECT datasource,
        unnest([
            CASE WHEN listing_count > 1 THEN 'listed_twice' END,
            CASE WHEN upload_count IS NULL THEN 'never_uploaded' END,
            CASE WHEN listing_count IS NULL THEN 'unregistered' END
        ]) AS problem,
        (
            SELECT min(other.datasource) FROM names AS other
            WHERE other.folded = names.folded AND other.listing_count > 0 AND names.listing_count IS NULL
        ) AS registered_as,
        coalesce(upload_count, 0) AS upload_count,
        last_uploaded_at
    FROM names
)
FROM findings WHERE problem IS NOT NULL
