"""Tests for the output and crash recovery of the build, publish and merge jobs."""

import json
import shutil
from operator import itemgetter
from pathlib import Path

import pytest

from metamart.analytics.report import dataset_report
from metamart.cli import main
from metamart.distributed import joins
from metamart.operators import export
from metamart.plans.build import ALL_MARTS, InvalidInputError, build_catalog
from metamart.plans.intake import quarantine_bad_uploads
from metamart.plans.merge import IncrementalLinksMart, IncrementalNodesMart
from metamart.plans.publish import PUBLISHED_MARTS, dry_run, publish, sync_table
from metamart.queries import list_queries_with_sql
from metamart.schemas import (
    MART_SCHEMAS,
    SERVED_COLUMNS,
    SERVED_NODES,
    SERVED_SEMANTICS,
    SERVING_TABLES,
)
from metamart.sources.uploads import UploadLog, read_documents
from metamart.storage.journal import FAILED, SUCCEEDED
from metamart.storage.marts import MartStore, MissingMartError, IncompleteBuildError
from metamart.storage.serving import FileServingStore
from metamart.storage.table import StoredTable
from tests.support.plain import DECEMBER_START, plain_catalog
from tests.support.sql import run_sql
from tests.support.tables import (
    assert_rows_equal,
    create_dataframe,
    model,
    collect_rows,
    read_stored_rows,
    upload,
    write_documents,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


def expected_mart_rows(tables_dir, mart):
    return (
        run_sql(tables_dir, mart)[1]
        if mart in list_queries_with_sql()
        else list(getattr(plain_catalog(tables_dir), mart)())
    )


def assert_serving_tables_match(serving_store, tables_dir, *empty_tables):
    for table in SERVING_TABLES:
        assert_rows_equal(
            serving_store.read(table),
            (
                []
                if table in empty_tables
                else plain_catalog(tables_dir).served[table.name].values()
            ),
        )


def copy_store_without_mart(store, mart, target_dir):
    return MartStore(
        store.spark,
        str(
            shutil.copytree(store.path, target_dir, ignore=shutil.ignore_patterns(mart))
        ),
    )


@pytest.fixture(scope="module")
def marts(spark, odd_tables, tmp_path_factory):
    """Return a mart store after an initial build, a build that crashed partway, and a successful rerun."""

    class CrashingMartStore(MartStore):
        def replace(self, mart, df):
            if mart in ALL_MARTS[3:]:
                raise SimulatedCrash
            super().replace(mart, df)

    log = UploadLog(spark, odd_tables)
    store = MartStore(spark, str(tmp_path_factory.mktemp("marts")))
    build_catalog(log.as_of(DECEMBER_START).documents(), store)
    with pytest.raises(SimulatedCrash):
        build_catalog(log.documents(), CrashingMartStore(spark, store.path))
    assert store.last_build() == FAILED
    assert [store.table(mart).version() for mart in ALL_MARTS] == [2] * 3 + [1] * 7
    build_catalog(log.documents(), store, marts=["mart_sources"])
    assert (store.last_build(["mart_sources"]), store.last_build()) == (
        SUCCEEDED,
        FAILED,
    )
    with pytest.raises(IncompleteBuildError):
        publish(store, FileServingStore(spark, str(tmp_path_factory.mktemp("unused"))))
    build_catalog(log.documents(), store)
    assert store.last_build() == SUCCEEDED
    return store


def test_build_reports_missing_documents_and_invalid_values(marts, odd_tables):
    missing = {
        (row["datasource"], row["artifact"])
        for row in read_stored_rows(f"{marts.path}/reports/missing_artifacts")
    }
    assert missing == {row[:2] for row in plain_catalog(odd_tables).missing_artifacts()}
    violations = {
        tuple(row.values())
        for row in read_stored_rows(f"{marts.path}/reports/strict_value_violations")
    }
    assert violations == set(run_sql(odd_tables, "strict_value_violations")[1])


def test_strict_build_fails_on_invalid_value_before_writing_marts(spark, tmp_path):
    manifest = {"nodes": {"m": model(published="on")}}
    tables_dir = write_documents(
        tmp_path / "in",
        manifest={"a": manifest},
        catalog={"a": {}},
        descriptor={"a": "x = 1"},
    )
    store = MartStore(spark, str(tmp_path / "marts"))
    with pytest.raises(InvalidInputError, match="0 missing documents and 1 bad values"):
        build_catalog(read_documents(spark, tables_dir), store, strict=True)
    assert [subdir.name for subdir in (tmp_path / "marts").iterdir()] == ["reports"]


def test_publish_retry_leaves_no_stale_or_duplicate_rows(
    spark, marts, odd_tables, tmp_path
):
    class CrashingServingStore(FileServingStore):
        def load(self, table, df, batch_size):
            super().load(table, df.limit(batch_size), batch_size)
            raise SimulatedCrash

    serving_store = FileServingStore(spark, str(tmp_path))
    serving_store.load(
        SERVED_SEMANTICS,
        create_dataframe(spark, [("stale",) * 8], SERVED_SEMANTICS.schema),
    )
    with pytest.raises(SimulatedCrash):
        publish(marts, CrashingServingStore(spark, serving_store.path), batch_size=5)
    publish(marts, serving_store)
    assert_serving_tables_match(serving_store, odd_tables)


def test_only_semantics_mart_is_optional_for_publish(
    spark, marts, odd_tables, tmp_path, caplog
):
    serving_store = FileServingStore(spark, str(tmp_path / "serving"))
    publish(marts, serving_store)
    versions = [serving_store.table(table).version() for table in SERVING_TABLES]
    for required_mart in (
        "mart_datasets",
        "mart_schemas",
        "mart_nodes",
        "mart_columns",
    ):
        with pytest.raises(MissingMartError, match=required_mart):
            publish(
                copy_store_without_mart(marts, required_mart, tmp_path / required_mart),
                serving_store,
            )
    assert [
        serving_store.table(table).version() for table in SERVING_TABLES
    ] == versions

    publish(
        copy_store_without_mart(marts, "mart_column_semantics", tmp_path / "optional"),
        serving_store,
    )
    assert "publishing without column semantics" in caplog.text
    assert_serving_tables_match(serving_store, odd_tables, SERVED_SEMANTICS)


def test_replaying_dry_run_reproduces_serving_tables(marts, odd_tables, tmp_path):
    replayed_tables = {}
    for _, _, action, table, _, key, values in sorted(
        collect_rows(dry_run(marts, str(tmp_path)))
    ):
        if action == "delete":
            replayed_tables[table] = {}
        else:
            replayed_tables[table][key] = tuple(json.loads(values).values())
    assert replayed_tables == plain_catalog(odd_tables).served


def test_sync_table_matches_full_export_and_is_idempotent(spark, odd_tables, tmp_path):
    serving_store = FileServingStore(spark, str(tmp_path))
    reference = plain_catalog(odd_tables)
    serving_store.load(
        SERVED_NODES,
        create_dataframe(
            spark, list(reference.earlier.export_nodes()), SERVED_NODES.schema
        ),
    )
    desired_df = create_dataframe(
        spark, list(reference.export_nodes()), SERVED_NODES.schema
    )
    changes_df = sync_table(serving_store, SERVED_NODES, desired_df)
    assert set(collect_rows(changes_df, "action")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert_rows_equal(serving_store.read(SERVED_NODES), reference.export_nodes())
    padded_tags_df = desired_df.selectExpr(
        "* except (tags)", "' ' || tags as tags"
    ).select(*desired_df.columns)
    assert_rows_equal(sync_table(serving_store, SERVED_NODES, padded_tags_df), [])
    assert serving_store.table(SERVED_NODES).version() == 2


@pytest.mark.parametrize(
    ("kind", "name"),
    [(IncrementalNodesMart, "mart_nodes"), (IncrementalLinksMart, "mart_entity_links")],
)
def test_merge_recovers_from_crash_and_is_idempotent(
    spark, odd_tables, tmp_path, monkeypatch, kind, name
):
    log = UploadLog(spark, odd_tables)
    mart = kind(spark, str(tmp_path))
    mart.merge(
        log.as_of(DECEMBER_START).labelled_uploads(*mart.artifacts), log.registry
    )
    new_uploads_df = log.uploads_since(DECEMBER_START, *mart.artifacts)
    original_merge = StoredTable.merge

    def crash_before_recording_uploads(table, df, remove):
        if table.path.endswith("uploads"):
            raise SimulatedCrash
        original_merge(table, df, remove)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "merge", crash_before_recording_uploads)
        mart.merge(new_uploads_df, log.registry)
    assert not mart.merge(new_uploads_df, log.registry).isEmpty()
    assert_rows_equal(
        mart.table.read().select(*MART_SCHEMAS[name].names),
        expected_mart_rows(odd_tables, name),
    )

    version = mart.table.version()
    assert mart.merge(log.labelled_uploads(*mart.artifacts), log.registry).isEmpty()
    assert mart.table.version() == version


def test_merge_applies_registry_changes(spark, tmp_path):
    uploads = [upload(datasource, {"nodes": {"m": model()}}) for datasource in "abc"]
    for i, registry in enumerate(["ab", "bc"]):
        tables_dir = write_tables(tmp_path / str(i), list(registry), manifest=uploads)
        assert (
            main(
                [
                    "merge",
                    "nodes",
                    "--tables",
                    tables_dir,
                    "--output",
                    str(tmp_path / "nodes"),
                ]
            )
            == 0
        )
        assert_rows_equal(
            IncrementalNodesMart(spark, str(tmp_path / "nodes"))
            .table.read()
            .select("datasource"),
            zip(registry),
        )


def test_dataset_report_requires_marts_and_is_read_only(marts, odd_tables, tmp_path):
    files_before = sorted(Path(marts.path).rglob("*"))
    assert_rows_equal(
        dataset_report(marts), plain_catalog(odd_tables).dataset_report_from_marts()
    )
    assert sorted(Path(marts.path).rglob("*")) == files_before
    with pytest.raises(MissingMartError):
        dataset_report(
            copy_store_without_mart(marts, "mart_sources", tmp_path / "fewer")
        )


def test_every_upload_is_accepted_or_quarantined_with_body(spark, odd_tables, tmp_path):
    quarantine_bad_uploads(UploadLog(spark, odd_tables), str(tmp_path))
    files = plain_catalog(odd_tables).files()
    uploads = [
        (artifact, entry.upload_id, entry.state, entry.body)
        for artifact, _, history in files
        for entry in history
    ]
    for table, states in (
        ("accepted", ("ok", "deleted")),
        ("quarantine", ("empty", "unreadable")),
    ):
        stored_rows = map(
            itemgetter("artifact", "upload_id", "state", "body"),
            read_stored_rows(tmp_path / table),
        )
        assert sorted(stored_rows) == sorted(row for row in uploads if row[2] in states)


@pytest.mark.parametrize(("max_hashes", "shuffled"), [(100, 4), (0, 5)])
def test_publish_shuffles_only_rows_with_duplicate_keys(
    spark, tmp_path, monkeypatch, max_hashes, shuffled
):
    nodes = [
        ("a", "m", "model"),
        ("b", "m", "model"),
        ("b", "m/p", "model"),
        ("c", "m", "seed"),
    ]
    columns = [("a", "m", column_name) for column_name in ("x", "y", "p/q")]
    columns += [
        ("b", "m", "x"),
        ("b", "m/p", "q"),
        ("c", "m", "x"),
        ("d", "m", "x"),
        ("a", None, "z"),
    ]
    mart_inputs = {
        "mart_nodes": ("resource_type", nodes),
        "mart_columns": ("column_name", columns),
    }
    mart_store = MartStore(spark, str(tmp_path / "marts"))
    serving_store = FileServingStore(spark, str(tmp_path / "serving"))
    for mart in PUBLISHED_MARTS:
        field_name, rows = mart_inputs.get(mart, ("unused", []))
        records = [
            dict(zip(("datasource", "unique_id", field_name), row)) for row in rows
        ]
        schema = MART_SCHEMAS[mart]
        mart_store.replace(
            mart,
            create_dataframe(
                spark,
                [tuple(map(record.get, schema.names)) for record in records],
                schema,
            ),
        )
    row_counts = {}
    original_last_write_wins = export.last_write_wins

    def spy_last_write_wins(df, table):
        row_counts[table.name] = df.count()
        return original_last_write_wins(df, table)

    monkeypatch.setattr(export, "last_write_wins", spy_last_write_wins)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", max_hashes)
    publish(mart_store, serving_store)
    assert_rows_equal(
        serving_store.read(SERVED_COLUMNS).select("id", "datasource"),
        [("m/x", "b"), ("m/y", "a"), ("m/p/q", "b")],
    )
    assert row_counts[SERVED_COLUMNS.name] == shuffled
