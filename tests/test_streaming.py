"""Tests that streaming jobs match batch results despite out-of-order rows and a replayed micro-batch."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metamart.cli import main
from metamart.sources.uploads import UploadLog
from metamart.streaming.activity import UploadActivityStream
from metamart.streaming.bursts import UploadBurstStream
from metamart.streaming.job import read_upload_stream
from metamart.streaming.marts import NodesStream, SearchEntriesStream
from metamart.streaming.pairing import RunPairingStream
from tests.support.plain import plain_catalog
from tests.support.tables import (
    UPLOAD_ARROW_SCHEMA,
    assert_rows_equal,
    create_dataframe,
    model,
    upload,
)


def write_upload_batch(input_dir, artifact, rows):
    table_dir = input_dir / f"{artifact}_uploads.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, UPLOAD_ARROW_SCHEMA),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.fixture
def replay(spark, odd_tables, tmp_path):
    """Return a function that runs a job in three micro-batches, simulating a crash after the second is written."""

    def run(job_class, *args):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        rows = {
            name: pq.read_table(f"{odd_tables}/{name}_uploads.parquet").to_pylist()
            for name in job_class.artifacts
        }
        for artifact_rows in rows.values():
            random.Random(5).shuffle(artifact_rows)
        for batch_ids in ([0, 1], [2]):
            for name in job_class.artifacts:
                for batch_id in batch_ids:
                    write_upload_batch(input_dir, name, rows[name][batch_id::3])
            job = job_class(spark, str(job_dir), *args)
            query = job.start(
                {
                    name: read_upload_stream(spark, str(input_dir), name, 1)
                    for name in job_class.artifacts
                }
            )
            query.awaitTermination()
            for commit in (job_dir / "checkpoint" / "commits").glob("*1*"):
                commit.unlink()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return job.read()

    return run


def test_nodes_stream_matches_batch_result(spark, replay, odd_tables):
    reference = plain_catalog(odd_tables)
    expected = [
        (
            *row,
            reference.latest_id("manifest", row.datasource),
            reference.latest_id("descriptor", row.datasource, "ok"),
        )
        for row in reference.mart_nodes()
    ]
    assert_rows_equal(
        replay(NodesStream, UploadLog(spark, odd_tables).registry), expected
    )


@pytest.mark.parametrize("kind", [NodesStream, SearchEntriesStream])
def test_stale_duplicate_and_unregistered_uploads_write_nothing(
    spark, settings, tmp_path, kind
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path / "shared")})
    job = kind(
        spark,
        str(tmp_path / "job"),
        create_dataframe(spark, [("a",)], "datasource string"),
    )
    body = {"nodes": {"m": model()}}
    latest_upload = upload("a", body, minute=5)
    write_upload_batch(tmp_path / "inbox", "descriptor", [])
    for rows in (
        [latest_upload],
        [
            latest_upload,
            upload("a", None, minute=1),
            upload("stranger", body, minute=9),
        ],
    ):
        write_upload_batch(tmp_path / "inbox", "manifest", rows)
        streams = {
            name: read_upload_stream(spark, str(tmp_path / "inbox"), name)
            for name in kind.artifacts
        }
        job.start(streams).awaitTermination()
        assert (job.mart.table.version(), job.read().count()) == (1, 1)
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()
    assert list((tmp_path / "shared").iterdir()) and not list(
        (tmp_path / "shared").glob("*/*")
    )


def test_activity_stream_matches_batch_result(replay, odd_tables):
    assert_rows_equal(
        replay(UploadActivityStream), plain_catalog(odd_tables).upload_activity()
    )


def test_burst_stream_matches_batch_result(replay, odd_tables):
    assert_rows_equal(
        replay(UploadBurstStream), plain_catalog(odd_tables).upload_bursts()
    )


def test_run_pairing_stream_matches_batch_result(replay, odd_tables):
    expected = list(plain_catalog(odd_tables).run_pairs())
    assert expected
    assert_rows_equal(replay(RunPairingStream), expected)


def test_late_arriving_upload_merges_two_bursts(spark, tmp_path):
    command = [
        "stream",
        "bursts",
        "--tables",
        str(tmp_path / "inbox"),
        "--output",
        str(tmp_path / "job"),
    ]
    job = UploadBurstStream(spark, str(tmp_path / "job"))
    on_time_uploads = {
        "manifest": [upload("a", "", 0)],
        "catalog": [upload("a", None, 60)],
        "descriptor": [],
    }
    for artifact, rows in on_time_uploads.items():
        write_upload_batch(tmp_path / "inbox", artifact, rows)
    assert main(command) == 0
    assert_rows_equal(
        job.read().drop("first_at", "last_at"), [("a", 1, 0, 0), ("a", 0, 1, 0)]
    )
    write_upload_batch(
        tmp_path / "inbox", "descriptor", [upload("a", "", 30, delay=200_000)] * 2
    )
    assert main(command) == 0
    assert_rows_equal(job.read().drop("first_at", "last_at"), [("a", 1, 1, 1)])


def test_state_store_partitions_are_capped_at_default_parallelism(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    job = RunPairingStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for artifact in job.artifacts:
        write_upload_batch(
            input_dir, artifact, [upload("a", {"metadata": {"invocation_id": "run"}})]
        )
    query = job.start(
        {
            artifact: read_upload_stream(spark, str(input_dir), artifact)
            for artifact in job.artifacts
        }
    )
    query.awaitTermination()
    assert {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    } == {2}
    assert_rows_equal(job.read().select("datasource", "invocation_id"), [("a", "run")])
