SELECT token, occurrences, entry_count, table_entry_count, datasource_count FROM token_counts
