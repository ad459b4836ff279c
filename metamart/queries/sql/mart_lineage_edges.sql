SELECT datasource, child_id AS child_unique_id, parent_id AS parent_unique_id FROM edges
