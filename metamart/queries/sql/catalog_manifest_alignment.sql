WITH in_storage AS (
    SELECT c AS catalog, CASE WHEN m.doc IS NOT NULL THEN m END AS manifest
    FROM registered_uploads AS c
    LEFT JOIN registered_uploads AS m
        ON m.artifact = 'manifest' AND m.datasource = c.datasource AND m.uploaded_at <= c.uploaded_at
    WHERE c.artifact = 'catalog' AND c.doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.upload_id ORDER BY m.uploaded_at DESC, m.upload_id DESC) = 1
)
SELECT catalog.upload_id AS catalog_upload_id, catalog.datasource AS datasource,
    manifest.upload_id AS manifest_upload_id,
    (epoch_us(catalog.uploaded_at) - epoch_us(manifest.uploaded_at)) // 1000000 AS lag_seconds,
    (catalog.doc ->> '$.metadata.invocation_id') = (manifest.doc ->> '$.metadata.invocation_id') AS same_run,
    CASE WHEN manifest IS NOT NULL THEN len([
        node FOR node IN coalesce(json_keys(catalog.doc, '$.nodes'), [])
        IF NOT list_contains(coalesce(json_keys(manifest.doc, '$.nodes'), []), node)
    ]) END AS unknown_nodes
FROM in_storage
