"""Helpers for writing small input tables and comparing results."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metamart.sources.documents import ARTIFACTS
from metamart.sources.uploads import (
    COMPILED_FILE_SCHEMA,
    KEY_PROFILE_SCHEMA,
    UPLOAD_SCHEMA,
)

START_TIME = datetime(2025, 6, 1, tzinfo=UTC)
UPLOAD_ARROW_SCHEMA = to_arrow_schema(UPLOAD_SCHEMA)
_upload_ids = count(1)


def upload(datasource, body, minute=0, delay=0):
    """Build an upload row dated ``minute`` minutes after ``START_TIME`` and received ``delay`` minutes later.

    Upload IDs increase with each call.
    """
    uploaded_at = START_TIME + timedelta(minutes=minute)
    return {
        "upload_id": next(_upload_ids),
        "datasource": datasource,
        "uploaded_at": uploaded_at,
        "received_at": uploaded_at + timedelta(minutes=delay),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def write_tables(
    tables_dir, registry=None, phrases=(), files=(), profiles=(), **uploads
):
    """Write the input tables and return their directory. The registry defaults to every datasource with an upload."""
    if registry is None:
        registry = sorted(
            {row["datasource"] for rows in uploads.values() for row in rows}
        )
    tables = {
        f"{name}_uploads": pa.Table.from_pylist(
            uploads.get(name, []), UPLOAD_ARROW_SCHEMA
        )
        for name in ARTIFACTS
    }
    tables["dataset_registry"] = pa.table(
        {"datasource": pa.array(registry, pa.string())}
    )
    tables["search_phrases"] = pa.table(
        {
            "phrase_id": pa.array(range(len(phrases)), pa.int64()),
            "phrase": pa.array(phrases, pa.string()),
        }
    )
    file_rows = [
        dict(zip(COMPILED_FILE_SCHEMA.names, (file_id, *file)))
        for file_id, file in enumerate(files)
    ]
    tables["compiled_files"] = pa.Table.from_pylist(
        file_rows, to_arrow_schema(COMPILED_FILE_SCHEMA)
    )
    profile_rows = [
        dict(zip(KEY_PROFILE_SCHEMA.names, profile)) for profile in profiles
    ]
    tables["key_profiles"] = pa.Table.from_pylist(
        profile_rows, to_arrow_schema(KEY_PROFILE_SCHEMA)
    )
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, tables_dir / f"{name}.parquet")
    return str(tables_dir)


def write_documents(tables_dir, files=(), **bodies):
    """Call ``write_tables`` with one upload per artifact and datasource, given as ``artifact={datasource: body}``."""
    uploads = {
        name: [upload(*item) for item in by_datasource.items()]
        for name, by_datasource in bodies.items()
    }
    return write_tables(tables_dir, files=files, **uploads)


def model(*columns, published=True, tags=(), **fields):
    """Build a manifest node for a model."""
    meta = {"published": published, "tags": list(tags)}
    return {
        "resource_type": "model",
        "meta": meta,
        "columns": {name: {} for name in columns},
        **fields,
    }


def create_dataframe(spark, rows, schema):
    """Create a small DataFrame from tuples. Uses Arrow to avoid the Python workers that a plain list would need."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def read_stored_rows(path):
    """Read the latest snapshot of a table that is always fully overwritten, as a list of dicts."""
    return pq.read_table(max(Path(path).glob("*-full-*"))).to_pylist()


@contextmanager
def running_ahead(request, query):
    """Run ``query(name, corpus)`` concurrently for a module's selected tests and yield futures of Arrow tables.

    On small inputs a query mostly waits on its own short stages, so running several takes little longer than one.
    """
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["corpus"]) for params in test_params]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            case: pool.submit(lambda case: query(*case).toArrow(), case)
            for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as plain tuples, with timestamps in UTC."""
    table = (
        result
        if isinstance(result, pa.Table)
        else result.select(*columns or "*").toArrow()
    )
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(result, expected):
    """Assert that the result has exactly the expected rows, in any order. Floats are compared approximately."""
    actual, expected = collect_rows(result), [
        tuple(map(_normalize_value, row)) for row in expected
    ]
    actual_counts = Counter(map(_non_float_values, actual))
    expected_counts = Counter(map(_non_float_values, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"
    assert _float_values(actual) == pytest.approx(_float_values(expected), rel=1e-9)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


def _non_float_values(row):
    return tuple(value for value in row if not isinstance(value, float))


def _float_values(rows):
    sorted_rows = sorted(rows, key=lambda row: repr(_non_float_values(row)))
    return [value for row in sorted_rows for value in row if isinstance(value, float)]
