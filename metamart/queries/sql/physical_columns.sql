SELECT datasource, unique_id, column_name AS col_name, catalog_type, catalog_index FROM physical
