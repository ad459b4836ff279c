"""Status log of the jobs that overwrite a set of tables, so readers can check that the tables are consistent."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from metamart.storage.filesystem import HadoopFolder

RUNNING = "running"
FAILED = "failed"
SUCCEEDED = "succeeded"


class Journal:
    """Job log stored as marker files named ``<sequence number>-<status>-<table bitmask>``.

    A marker without a bitmask applies to all tables.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[str]):
        self._folder = HadoopFolder(spark, path)
        self._tables = tables

    def status(self, tables: Collection[str] | None = None) -> str | None:
        """Return the combined status of the latest job on each table, or None if no job has run yet.

        The result is 'succeeded' if all of those jobs succeeded. Otherwise it is the status of the most recent one that
        did not: 'failed' or 'running'. A killed job remains 'running'.
        """
        pending_mask = self._bits(tables)
        combined_status = None
        for marker in self._folder.markers():
            _, status, *mask_fields = marker.split("-")
            marker_mask = int(mask_fields[0], 16) if mask_fields else self._bits(None)
            if marker_mask & pending_mask:
                if status != SUCCEEDED:
                    return status
                pending_mask = pending_mask & ~marker_mask
                combined_status = status
        return combined_status

    @contextmanager
    def recording(self, tables: Collection[str] | None = None) -> Iterator[None]:
        """Record the start and outcome of a block that overwrites ``tables``."""
        self._record(RUNNING, tables)
        try:
            yield
        except BaseException:
            self._record(FAILED, tables)
            raise
        self._record(SUCCEEDED, tables)

    def _bits(self, tables: Collection[str] | None) -> int:
        return sum(
            1 << i
            for i, name in enumerate(self._tables)
            if tables is None or name in tables
        )

    def _record(self, status: str, tables: Collection[str] | None) -> None:
        self._folder.add_marker(
            f"{len(self._folder.markers()) + 1:010d}-{status}-{self._bits(tables):x}"
        )
