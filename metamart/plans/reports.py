"""Data quality reporting: write problem rows to a table and log their count."""

import logging

from pyspark.sql import DataFrame

from metamart.operators.validation import missing_artifacts
from metamart.sources.documents import Documents
from metamart.storage.table import StoredTable

log = logging.getLogger(__name__)


def report(problems: DataFrame, path: str, description: str) -> int:
    """Write ``problems`` to ``path``, log a warning if there are any, and return the row count."""
    count = StoredTable.save(problems, path).count()
    if count:
        log.warning("%d %s; see %s", count, description, path)
    return count


def report_missing(documents: Documents, output_dir: str, *artifacts: str) -> int:
    """``report`` the registered datasets' absent and unusable documents in ``<folder>/missing_artifacts``."""
    states = {
        artifact: documents.parsed(artifact).select("datasource", "state")
        for artifact in artifacts
    }
    description = f"missing or unusable files ({', '.join(artifacts)})"
    return report(
        missing_artifacts(documents.registry, states),
        f"{output_dir}/missing_artifacts",
        description,
    )
