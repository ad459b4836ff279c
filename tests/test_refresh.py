"""End-to-end refresh tests from storage folders to serving tables, using two datasets with hand-computed marts."""

import json

import pytest

from metamart.analytics.overview import section_sizes, served_datasets
from metamart.cli import main
from metamart.plans.intake import prepare_descriptors, store_raw_table
from metamart.schemas import SERVED_DATASETS, SERVED_SEMANTICS
from metamart.sources import folders
from metamart.sources.descriptors import DeploymentTarget, read_descriptor_records
from metamart.sources.documents import CATALOG, MANIFEST
from metamart.sources.folders import read_folders
from metamart.sources.registry import InvalidRegistryError, read_registry
from metamart.storage.marts import MartStore
from metamart.storage.serving import FileServingStore
from tests.support.tables import (
    assert_rows_equal,
    create_dataframe,
    collect_rows,
    read_stored_rows,
)

CITY_STATS = "model.alpha.city_stats"
DRAFT = "model.alpha.draft"
SALES = "model.beta.sales"
CITIES_SOURCE_ID = "source.alpha.raw.cities"
FILES = {
    "alpha/descriptor.toml": """
        targets.local.public_url = "https://data.example.org"
        [meta]
        title = "Alpha"
        tags = ["geo", "統計"]
        license = "CC-BY-4.0"
        [meta.schemas]
        main.title = "Main"
        open.license = "CC0"
    """,
    "alpha/dbt/manifest.json": {
        "metadata": {
            "dbt_version": "1.11.2",
            "generated_at": "2024-01-01T00:00:00Z",
            "invocation_id": "run-1",
        },
        "nodes": {
            CITY_STATS: {
                "resource_type": "model",
                "name": "city_stats",
                "schema": "main",
                "description": "Per city",
                "compiled_code": " select 1;\n",
                "meta": {"published": True, "tags": ["geo", "人口"], "title": "Cities"},
                "columns": {
                    "city_code": {
                        "description": "Code",
                        "data_type": "text",
                        "meta": {"title": "City"},
                    },
                    "pop": {},
                },
            },
            DRAFT: {
                "resource_type": "model",
                "name": "draft",
                "schema": "open",
                "meta": {"license": ""},
            },
            "test.alpha.t1": {"resource_type": "test", "name": "t1"},
        },
        "sources": {
            CITIES_SOURCE_ID: {"source_name": "raw", "name": "cities", "tags": ["ext"]}
        },
        "parent_map": {
            CITY_STATS: [CITIES_SOURCE_ID],
            DRAFT: [CITY_STATS],
            CITIES_SOURCE_ID: [],
        },
        "semantic_models": {
            "semantic_model.alpha.city": {
                "node_relation": {"alias": "city_stats"},
                "entities": [{"name": "city", "type": "primary", "expr": "city_code"}],
                "dimensions": [{"name": "year", "type": "time"}],
                "measures": [{"name": "total", "agg": "sum", "expr": "pop * 1"}],
            }
        },
    },
    "alpha/dbt/catalog.json": {
        "nodes": {
            CITY_STATS: {
                "columns": {
                    "extra": {"type": "INTEGER", "index": 1},
                    "city_code": {"type": "VARCHAR", "index": 2},
                }
            }
        }
    },
    "beta/descriptor.toml": 'meta.title = "Beta"',
    "beta/dbt/catalog.json": {"nodes": {}},
    "beta/dbt/manifest.json": {
        "nodes": {SALES: {"resource_type": "model", "name": "sales", "schema": "main"}},
        "semantic_models": {
            "semantic_model.beta.sales": {
                "node_relation": {"alias": "sales"},
                "entities": [{"name": "city", "type": "foreign"}],
            }
        },
    },
    # Synthetic test case: a malformed file in a folder that is not in the registry.
    "unlisted/dbt/manifest.json": "<html>",
    "registry.yml": """
        datasets:
          - name: alpha  # first
            description: "name: no"
          - description: second
            name: "beta"
    """,
}


def write_files(base_dir, files):
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        content = (
            json.dumps(content, indent=2) if isinstance(content, dict) else content
        )
        (base_dir / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(base_dir)


def refresh(work_dir, files, *options):
    base_dir = write_files(work_dir / "storage", files)
    output_args = [
        "--marts",
        str(work_dir / "marts"),
        "--serving",
        str(work_dir / "serving"),
    ]
    input_args = [
        "--storage",
        base_dir,
        "--registry",
        f"{base_dir}/registry.yml",
        "--target",
        "local",
    ]
    return main(["refresh", *input_args, *output_args, *options])


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("refresh")
    assert refresh(work_dir, FILES, "--strict") == 0
    return work_dir


@pytest.mark.parametrize(
    ("mart", "columns", "expected"),
    [
        (
            "mart_datasets",
            "ducklake_url license tags_json dbt_version",
            [
                (
                    "https://data.example.org/alpha/ducklake.duckdb",
                    "CC-BY-4.0",
                    '["geo","統計"]',
                    "1.11.2",
                ),
                ("https://default.example.org/beta/ducklake.duckdb", "", "[]", None),
            ],
        ),
        (
            "mart_schemas",
            "datasource schema_name title",
            [("alpha", "main", "Main"), ("alpha", "open", None)],
        ),
        (
            "mart_nodes",
            "name node_index license compiled_code",
            [("city_stats", 1, "CC-BY-4.0", "select 1;\n"), ("draft", 2, "CC0", None)]
            + [("t1", 3, "CC-BY-4.0", None), ("sales", 1, "", None)],
        ),
        (
            "mart_columns",
            "column_name column_index data_type",
            [("city_code", 2, "VARCHAR"), ("pop", 2, "")],
        ),
        (
            "mart_sources",
            "unique_id tags_json meta_json",
            [(CITIES_SOURCE_ID, '["ext"]', None)],
        ),
        (
            "mart_lineage_edges",
            "child_unique_id parent_unique_id",
            [(CITY_STATS, CITIES_SOURCE_ID), (DRAFT, CITY_STATS)],
        ),
        ("mart_semantic_models", "table_unique_id", [(CITY_STATS,), (SALES,)]),
        (
            "mart_column_semantics",
            "column_name semantic_role",
            [
                ("city_code", "entity"),
                ("year", "dimension"),
                (None, "measure"),
                ("city", "entity"),
            ],
        ),
        (
            "mart_entity_links",
            "from_type from_column to_type to_column",
            [
                ("primary", "city_code", "foreign", "city"),
                ("foreign", "city", "primary", "city_code"),
            ],
        ),
        (
            "mart_search_entries",
            "search_text href",
            [
                (text, "/datasets/alpha/main/city_stats")
                for text in (
                    "city stats Cities Per city geo 人口",
                    "city code City Code city stats",
                    "pop   city stats",
                )
            ],
        ),
    ],
    ids=lambda value: value if str(value).startswith("mart_") else "",
)
def test_refresh_writes_expected_mart_rows(spark, refreshed, mart, columns, expected):
    assert_rows_equal(
        MartStore(spark, str(refreshed / "marts")).read(mart).select(*columns.split()),
        expected,
    )


def test_refresh_publishes_serving_tables(spark, refreshed):
    serving_store = FileServingStore(spark, str(refreshed / "serving"))
    summary_df = served_datasets(serving_store).drop("ducklake_url")
    assert_rows_equal(
        summary_df,
        [
            ("alpha", "Alpha", "1.11.2", 2, 2, 1, 2, 3),
            ("beta", "Beta", None, 0, 1, 0, 0, 1),
        ],
    )
    assert (f"{CITY_STATS}/_/measure/total",) in collect_rows(
        serving_store.read(SERVED_SEMANTICS), "id"
    )


def test_failed_build_exits_non_zero_and_publishes_nothing(spark, tmp_path):
    assert refresh(tmp_path, FILES | {"beta/descriptor.toml": ""}, "--strict") == 1
    assert not (tmp_path / "serving").exists()
    assert not list((tmp_path / "marts").glob("mart_*"))
    assert (
        main(
            [
                "publish",
                "--marts",
                str(tmp_path / "marts"),
                "--serving",
                str(tmp_path / "serving"),
            ]
        )
        == 1
    )


def test_publish_cli_supports_dry_run_and_changes_only(spark, refreshed, tmp_path):
    command = ["publish", "--marts", str(refreshed / "marts")]
    assert (
        main([*command, "--dry-run", str(tmp_path / "review"), "--batch-size", "10"])
        == 0
    )
    assert (
        sorted(row["batch"] for row in read_stored_rows(tmp_path / "review"))
        == [1] * 10 + [2] * 8
    )
    assert (
        main([*command, "--serving", str(tmp_path / "serving"), "--changes-only"]) == 0
    )
    incremental_store, full_store = (
        FileServingStore(spark, str(work_dir / "serving"))
        for work_dir in (tmp_path, refreshed)
    )
    assert_rows_equal(incremental_store.keys(), collect_rows(full_store.keys()))
    assert_rows_equal(
        incremental_store.read(SERVED_DATASETS),
        collect_rows(full_store.read(SERVED_DATASETS)),
    )


@pytest.mark.parametrize(
    ("by_name", "more"), [(False, []), (True, ["at 12:00"])], ids=["scanned", "fetched"]
)
def test_folder_names_are_treated_literally_and_invalid_files_are_reported(
    spark, tmp_path, by_name, more
):
    valid_names = ["a b%20c", "_hidden", ".dot", "統計", "UPPER", "x[1]*", "k=v", *more]
    # These malformed files are synthetic test data.
    invalid_bodies = {
        "cut": '{"nodes": {',
        "twice": "{} {}",
        "latin": b'{"a": "\xe9"}',
        "empty": "",
    }
    bodies = dict.fromkeys(valid_names, '{"nodes": {"n": 1}}') | invalid_bodies
    files = {f"{name}/dbt/manifest.json": body for name, body in bodies.items()}
    registry_df = create_dataframe(
        spark, list(zip([*valid_names, *invalid_bodies, "upper"])), "datasource string"
    )
    documents = read_folders(
        write_files(tmp_path / "base [1]", files), registry_df, by_name=by_name
    )

    raw_df = store_raw_table(documents, MANIFEST, str(tmp_path / "out"))
    assert raw_df.columns == [
        "datasource",
        "nodes",
        "sources",
        "parent_map",
        "metadata",
        "semantic_models",
    ]
    assert_rows_equal(
        section_sizes(raw_df, MANIFEST),
        [(name, None, None, 1, 0, 0, 0) for name in valid_names],
    )
    reasons = {
        row["datasource"]: row["reason"]
        for row in read_stored_rows(tmp_path / "out" / "missing_artifacts")
    }
    assert reasons == dict.fromkeys(["cut", "twice", "latin"], "unreadable") | {
        "empty": "absent",
        "upper": "absent",
    }
    assert_rows_equal(
        section_sizes(
            store_raw_table(documents, CATALOG, str(tmp_path / "none")), CATALOG
        ),
        [],
    )


def test_reader_selection_is_independent_of_registry_size(spark, tmp_path):
    registry_df = spark.range(60_000).selectExpr("string(id) as datasource")
    manifests_df = read_folders(
        write_files(tmp_path, {"7/dbt/manifest.json": "{}"}), registry_df
    ).manifests
    assert len(manifests_df.inputFiles()) == 1
    assert_rows_equal(manifests_df.select("datasource"), [("7",)])


@pytest.mark.parametrize(
    ("listed", "names"),
    [
        ("- {name: a, description: x}\n- {name: 'b #1'}", ["a", "b #1"]),
        (
            "version: 2\nsets:\n  - owner:\n      name: team\n    name: no\n  - name: 2020",
            ["no", "2020"],
        ),
    ],
)
def test_registry_is_parsed_as_yaml(spark, tmp_path, listed, names):
    assert_rows_equal(
        read_registry(spark, write_files(tmp_path, {"r.yml": listed}) + "/r.yml"),
        zip(names),
    )


@pytest.mark.parametrize(
    "listed", ["", "sets: []", "- title: a", "- {name: a", "name: a"]
)
def test_registry_without_dataset_names_is_rejected(spark, tmp_path, listed):
    with pytest.raises(InvalidRegistryError):
        read_registry(
            spark, write_files(tmp_path / "alone", {"r.yml": listed}) + "/r.yml"
        )
    assert refresh(tmp_path, FILES | {"registry.yml": listed}) == 1
    assert not (tmp_path / "serving").exists()


def test_missing_storage_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folders(
            str(tmp_path / "nowhere"),
            create_dataframe(spark, [("alpha",)], "datasource string"),
        )


def test_descriptor_records_round_trip_as_one_json_file_per_dataset(spark, tmp_path):
    base_dir = write_files(tmp_path / "storage", FILES)
    documents = read_folders(
        base_dir,
        read_registry(spark, f"{base_dir}/registry.yml"),
        DeploymentTarget("other", "https://fallback/"),
    )
    prepared_df = prepare_descriptors(documents, str(tmp_path / "out"))
    lines = [
        line
        for file in (tmp_path / "out" / "records").glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    records = {
        f"{record['datasource']}_meta.json": record for record in map(json.loads, lines)
    }
    assert records["alpha_meta.json"]["tags"] == ["geo", "統計"]
    assert (
        records["alpha_meta.json"]["ducklake_url"]
        == "https://fallback//alpha/ducklake.duckdb"
    )
    assert_rows_equal(
        read_descriptor_records(spark, write_files(tmp_path / "single", records)),
        collect_rows(prepared_df),
    )


def test_scan_avoids_driver_file_listing_above_folder_limit(
    spark, tmp_path, monkeypatch
):
    names = ["a b%20c", "_hidden", ".dot", "統計", "x[1]*", "k=v"]
    files = {f"{name}/dbt/manifest.json": name for name in names}
    files |= {
        "empty/dbt/manifest.json": "",
        "other/dbt/catalog.json": "{}",
        "loose.txt": "x",
    }
    base_dir = write_files(tmp_path / "base [1]", files)
    expected = [(name, name.encode()) for name in names]
    assert_rows_equal(
        folders.scan_files(spark, base_dir, "dbt/manifest.json"), expected
    )
    monkeypatch.setattr(folders, "MAX_FOLDERS_MATCHED", 3)
    scanned_df = folders.scan_files(spark, base_dir, "dbt/manifest.json")
    assert not scanned_df.inputFiles()
    assert_rows_equal(scanned_df, expected)
