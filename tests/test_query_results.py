"""Tests for exact query results, which must match their SQL or, where SQL cannot express them, a Python reference."""

import pytest

from metamart.queries import discover_queries, list_queries_with_sql
from metamart.schemas import MART_SCHEMAS, SERVING_TABLES
from metamart.sources.raw import RAW_TABLES
from tests.support.plain import ReferenceCatalog, plain_catalog
from tests.support.tables import assert_rows_equal, running_ahead

QUERIES = discover_queries()
QUERIES_WITH_SQL = list_queries_with_sql()
QUERIES_WITH_PYTHON_REFERENCE = sorted(
    name
    for name in QUERIES
    if name not in QUERIES_WITH_SQL and hasattr(ReferenceCatalog, name)
)
EMPTY_INPUT_ROWS = {
    "build_from_raw_layer": [
        *(("raw", name, 0, 0) for name in RAW_TABLES.values()),
        *(("mart", name, 0, 0) for name in MART_SCHEMAS),
    ],
    "license_rollup": [("total", "(all)", "(all)", 0, 0, 0)],
    "approx_distinct_columns": [("all", 0, 0, 0)],
    "publish_dry_run": [
        (position, 1, "delete", table.name, None, None)
        for position, table in enumerate(SERVING_TABLES, 1)
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, corpora):
    with running_ahead(
        request, lambda name, corpus: QUERIES[name](spark, corpora[corpus])
    ) as futures:
        yield futures


@pytest.mark.parametrize("corpus", ["odd", "sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_PYTHON_REFERENCE)
def test_query_matches_python_reference(results, corpora, name, corpus):
    expected = list(getattr(plain_catalog(corpora[corpus]), name)())
    assert expected
    assert_rows_equal(results[name, corpus].result(), expected)


@pytest.mark.parametrize("corpus", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, name, corpus):
    assert_rows_equal(results[name, corpus].result(), EMPTY_INPUT_ROWS.get(name, []))
