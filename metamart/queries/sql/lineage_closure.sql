SELECT datasource, lower_id AS unique_id, upper_id AS ancestor_id, distance FROM paths WHERE lower_id != upper_id
