-- The relations that the other files select from. Unused ones cost nothing.
WITH RECURSIVE
registered AS (SELECT DISTINCT datasource FROM dataset_registry),
uploads AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM (
        SELECT DISTINCT 'manifest' AS artifact, * FROM manifest_uploads
        UNION ALL SELECT DISTINCT 'catalog', * FROM catalog_uploads
    )
),
registered_uploads AS (SELECT * FROM uploads SEMI JOIN registered USING (datasource)),
live AS (
    SELECT artifact, datasource, doc FROM registered_uploads
    QUALIFY row_number() OVER (PARTITION BY artifact, datasource ORDER BY uploaded_at DESC, upload_id DESC) = 1
        AND doc IS NOT NULL
),
entries AS (
    SELECT artifact, datasource, section.key AS section, entry.key AS unique_id, entry.value AS item
    FROM live, json_each(doc) AS section, json_each(section.value) AS entry
    WHERE section.type = 'OBJECT'
),
nodes AS (
    SELECT datasource, unique_id, item,
        item ->> 'resource_type' AS resource_type,
        item ->> 'name' AS name,
        coalesce(resource_type = 'model', false) AS is_model,
        translate(item ->> '$.meta.published', 'AEFLNORSTUY', 'aeflnorstuy') AS folded_flag,
        is_model AND coalesce(folded_flag IN ('true', 't', 'yes', 'y', '1'), false) AS is_table
    FROM entries WHERE artifact = 'manifest' AND section = 'nodes'
),
sources AS (SELECT * FROM entries WHERE artifact = 'manifest' AND section = 'sources'),
semantic_models AS (
    SELECT *, 'model.' || datasource || '.' || (item ->> '$.node_relation.alias') AS table_id
    FROM entries WHERE artifact = 'manifest' AND section = 'semantic_models'
),
edges AS (
    SELECT datasource, unique_id AS child_id, listed.value ->> '$' AS parent_id
    FROM entries, json_each(item) AS listed
    WHERE artifact = 'manifest' AND section = 'parent_map' AND json_type(item) = 'ARRAY'
),
lineage AS (SELECT DISTINCT * FROM edges WHERE parent_id IS NOT NULL),
-- The shortest way up from an id to each id that it reaches, itself included if it lies on a cycle.
paths (datasource, lower_id, upper_id, distance) USING KEY (datasource, lower_id, upper_id) AS (
    SELECT datasource, child_id, parent_id, 1 FROM lineage
    UNION ALL
    SELECT DISTINCT p.datasource, p.lower_id, e.parent_id, p.distance + 1
    FROM paths AS p
    JOIN lineage AS e ON e.datasource = p.datasource AND e.child_id = p.upper_id
    ANTI JOIN recurring.paths AS seen
        ON seen.datasource = p.datasource AND seen.lower_id = p.lower_id AND seen.upper_id = e.parent_id
),
node_columns AS (
    SELECT artifact, datasource, unique_id, listed.key AS column_name, listed.value AS spec,
        translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_name
    FROM entries, json_each(item, '$.columns') AS listed
    WHERE section = 'nodes' AND json_type(item, '$.columns') = 'OBJECT'
),
declared AS (
    SELECT * EXCLUDE (artifact) FROM node_columns JOIN nodes USING (datasource, unique_id) WHERE artifact = 'manifest'
),
physical AS (
    SELECT datasource, unique_id, column_name, folded_name,
        spec ->> 'type' AS catalog_type,
        translate(catalog_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_type,
        spec ->> 'index' AS index_text,
        CASE WHEN regexp_full_match(index_text, '-?[0-9]+') THEN try_cast(index_text AS INTEGER) END AS catalog_index
    FROM node_columns WHERE artifact = 'catalog'
),
resolved_columns AS (
    SELECT declared.*,
        coalesce(spec ->> '$.meta.title', '') AS title,
        spec ->> 'description' AS description,
        coalesce(catalog_type, spec ->> 'data_type', '') AS data_type,
        coalesce(catalog_index, count(*) OVER (PARTITION BY unique_id ORDER BY column_name, datasource))::INTEGER
            AS column_index
    FROM declared LEFT JOIN physical USING (datasource, unique_id, column_name)
),
members AS (
    SELECT datasource, unique_id AS semantic_model_id, table_id, role,
        listed.value ->> 'name' AS name,
        CASE WHEN role != 'measure' THEN listed.value ->> 'type' END AS member_type,
        CASE WHEN role = 'measure' THEN listed.value ->> 'agg' END AS agg,
        coalesce(listed.value ->> 'expr', name) AS expr,
        CASE WHEN regexp_full_match(expr, '[A-Za-z_]\w*') THEN expr END AS column_name,
        coalesce(listed.value ->> 'description', '') AS description
    FROM semantic_models,
        (VALUES ('entity', 'entities'), ('dimension', 'dimensions'), ('measure', 'measures')) AS roles (role, list),
        json_each(item -> list) AS listed
    WHERE json_type(item -> list) = 'ARRAY'
),
entities AS (SELECT * FROM members WHERE role = 'entity' AND name IS NOT NULL),
links AS (
    SELECT here, there FROM entities AS here JOIN entities AS there ON here.name = there.name
    WHERE here.datasource != there.datasource OR here.table_id IS DISTINCT FROM there.table_id
),
keyed_members AS (
    SELECT *, concat_ws('/', coalesce(table_id, 'None'), coalesce(column_name, '_'), role, coalesce(name, 'None')) AS id
    FROM members
),
search_entries AS (
    SELECT *, array_to_string([coalesce(piece, '') FOR piece IN pieces], ' ') AS search_text,
        translate(search_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_text,
        format('/datasets/{}/{}/{}', datasource, item ->> 'schema', name) AS href
    FROM (
        SELECT 'table' AS entry_type, datasource, unique_id, item, name, NULL AS column_name,
            item ->> 'description' AS description,
            [replace(name, '_', ' '), item ->> '$.meta.title', description,
                array_to_string(item ->> '$.meta.tags[*]', ' ')] AS pieces
        FROM nodes WHERE is_table
        UNION ALL
        SELECT 'column', datasource, unique_id, item, name, column_name, spec ->> 'description',
            [replace(column_name, '_', ' '), spec ->> '$.meta.title', spec ->> 'description', replace(name, '_', ' ')]
        FROM declared WHERE is_table
    )
),
-- The tokens of the search entries, and under the entry type 'phrase' those of the search phrases.
tokens AS (
    SELECT * EXCLUDE (run),
        unnest(CASE WHEN run < '~' OR length(run) = 1 THEN [run] ELSE [run[i:i + 1] FOR i IN range(1, length(run))] END)
            AS token
    FROM (
        SELECT * EXCLUDE (folded_text),
            unnest(regexp_extract_all(folded_text, '[a-z0-9]+|[\x{3041}-\x{30FA}\x{30FC}\x{4E00}-\x{9FFF}]+')) AS run
        FROM (
            SELECT entry_type, datasource, unique_id, column_name, folded_text FROM search_entries
            UNION ALL BY NAME
            SELECT 'phrase' AS entry_type, phrase_id,
                translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_text
            FROM search_phrases
        )
    )
),
token_counts AS (
    SELECT token, count(*) AS occurrences,
        count(DISTINCT (datasource, unique_id, column_name)) AS entry_count,
        count(DISTINCT (datasource, unique_id)) FILTER (entry_type = 'table') AS table_entry_count,
        count(DISTINCT datasource) AS datasource_count
    FROM tokens WHERE entry_type != 'phrase' GROUP BY token
),
readers AS (
    SELECT DISTINCT datasource AS reader, item ->> 'database' AS upstream FROM sources
    WHERE upstream != reader AND upstream IN (FROM registered)
)
