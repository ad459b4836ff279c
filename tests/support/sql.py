"""Run the library's DuckDB SQL against a directory of Parquet tables."""

import duckdb

from metamart.queries import get_equivalent_sql

_INPUT_TABLES = (
    "dataset_registry",
    "manifest_uploads",
    "catalog_uploads",
    "descriptor_uploads",
    "search_phrases",
)


def run_sql(input_dir, query):
    """Run a query's equivalent SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in _INPUT_TABLES:
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        result = connection.sql(get_equivalent_sql(query))
        return result.columns, result.fetchall()
