"""Shared fixtures for the Spark session and input table directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from metamart.session import create_session, temporary_settings
from tests.support.corpus import write_edge_case_corpus
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a time zone far from UTC to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
            ),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the rest of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )


@pytest.fixture(scope="session")
def sample_tables():
    """Return the path to a corpus of about 200 generated datasets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write a corpus of a few dozen edge-case datasets and return its path."""
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def corpora(sample_tables, odd_tables, tmp_path_factory):
    """Return the paths of the sample, edge-case and empty corpora, keyed by name."""
    return {
        "sample": sample_tables,
        "odd": odd_tables,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(params=["odd", "sample"])
def tables(request, corpora):
    return corpora[request.param]
