"""Streaming jobs that update marts incrementally as documents arrive.

Each batch is a single ``IncrementalMart.merge`` call, so these jobs keep no streaming state. Uploads for unregistered
datasets are filtered out first, and a dataset is rebuilt only when its upload position advances, so late or duplicate
uploads cause no writes.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from metamart.plans.merge import (
    IncrementalMart,
    IncrementalNodesMart,
    IncrementalSearchEntriesMart,
)
from metamart.storage.scratch import scratch_scope
from metamart.streaming.job import StreamJob, labelled


class _MartStream(StreamJob):
    kind: type[IncrementalMart]
    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame):
        super().__init__(spark, folder)
        self.mart = self.kind(spark, folder)
        self._registry = registry

    def read(self) -> DataFrame:
        return self.mart.table.read()

    def _writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        return labelled(streams).writeStream.foreachBatch(self._run_batch)

    def _run_batch(self, uploads_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.mart.merge(uploads_df, self._registry)


class NodesStream(_MartStream):
    """Maintains the nodes mart with each row's source uploads. A new descriptor also updates existing nodes."""

    kind = IncrementalNodesMart
    artifacts = kind.artifacts


class SearchEntriesStream(_MartStream):
    """Maintains the search entries with their table ID and manifest upload.

    Entries are deleted when their table is no longer published.
    """

    kind = IncrementalSearchEntriesMart
    artifacts = kind.artifacts
