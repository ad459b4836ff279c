"""Tests for CLI commands not covered by the job tests."""

import pyarrow.parquet as pq
import pytest

from metamart.cli import main
from metamart.sources.descriptors import RECORD_SCHEMA
from metamart.storage.marts import MartStore
from metamart.storage.table import StoredTable
from tests.support.tables import assert_rows_equal, write_documents


@pytest.fixture
def one_dataset(spark, tmp_path):
    descriptor = "targets.edge.public_url = 'https://edge.example'\nmeta.schemas.main.title = 'Main'"
    return write_documents(tmp_path / "tables", descriptor={"a": descriptor})


def test_prepare_uses_target_option(spark, one_dataset, tmp_path):
    assert (
        main(
            [
                "prepare",
                "--tables",
                one_dataset,
                "--target",
                "edge",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    records_df = StoredTable(
        spark, str(tmp_path / "out" / "records"), RECORD_SCHEMA, file_format="json"
    ).read()
    assert_rows_equal(
        records_df.select("ducklake_url"), [("https://edge.example/a/ducklake.duckdb",)]
    )


def test_build_fails_on_missing_documents_only_if_strict(spark, one_dataset, tmp_path):
    command = [
        "build",
        "--tables",
        one_dataset,
        "--marts",
        str(tmp_path / "marts"),
        "--only",
        "mart_schemas",
    ]
    assert main([*command, "--strict"]) == 1
    assert main(command) == 0
    assert [mart_dir.name for mart_dir in (tmp_path / "marts").glob("mart_*")] == [
        "mart_schemas"
    ]
    assert_rows_equal(
        MartStore(spark, str(tmp_path / "marts")).read("mart_schemas"),
        [("a", "main", "Main")],
    )


def test_store_build_report_and_superseded_end_to_end(
    spark, one_dataset, tmp_path, capsys
):
    raw_dir = str(tmp_path / "raw")
    marts_dir = str(tmp_path / "marts")
    assert main(["build", "--raw", raw_dir, "--marts", marts_dir]) == 1
    for _ in range(2):
        assert main(["store", "--tables", one_dataset, "--output", raw_dir]) == 0
    assert main(["build", "--raw", raw_dir, "--marts", marts_dir, "--strict"]) == 1
    assert main(["build", "--raw", raw_dir, "--marts", marts_dir]) == 0
    assert (
        main(["report", "--marts", marts_dir, "--output", str(tmp_path / "report")])
        == 0
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "report"), [("a", "", 0, 0, [], 0, 0, 0, 0, 0)]
    )
    capsys.readouterr()
    assert (
        main(["superseded", f"{raw_dir}/raw_descriptors", f"{marts_dir}/mart_schemas"])
        == 0
    )
    assert capsys.readouterr().out.split() == [
        str(min((tmp_path / "raw" / "raw_descriptors").glob("0*")))
    ]


def test_query_prints_or_writes_result(one_dataset, tmp_path, capsys):
    command = ["query", "mart_schemas", "--tables", one_dataset]
    assert main(command) == 0
    assert "Main" in capsys.readouterr().out
    assert main([*command, "--output", str(tmp_path / "out")]) == 0
    assert_rows_equal(pq.read_table(tmp_path / "out"), [("a", "main", "Main")])


def test_storage_option_requires_registry(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["build", "--storage", "somewhere", "--marts", "elsewhere"])
    assert exc_info.value.code == 2
    assert "--storage needs --registry" in capsys.readouterr().err
