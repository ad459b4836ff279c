"""Shared source, folder layout and startup logic for the streaming jobs.

Uploads can arrive months late and must still be processed, so no job sets a watermark. State therefore grows with the
upload log and is stored in RocksDB, on disk and off-heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from metamart.session import get_shuffle_partitions, temporary_settings
from metamart.sources.uploads import UPLOAD_SCHEMA, upload_table_path
from metamart.storage.scratch import materialize, scratch_scope
from metamart.storage.table import StoredTable

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_upload_stream(
    spark: SparkSession, input_dir: str, artifact: str, files_per_batch: int = 1000
) -> DataFrame:
    """The uploads of one artifact, from Parquet files that keep arriving in ``<inbox>/<artifact>_uploads.parquet``."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(upload_table_path(input_dir, artifact))


def labelled(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union the streams, adding an ``artifact`` column that identifies each row's source."""
    return reduce(
        DataFrame.union,
        (df.withColumn("artifact", lit(artifact)) for artifact, df in streams.items()),
    )


class StreamJob(ABC):
    """Base class for jobs that consume the uploads of ``artifacts``. The output table and checkpoint share a folder.

    Processing is exactly-once: a job can be stopped or killed at any time and restarted on the same folder without
    losing or duplicating rows.
    """

    artifacts: tuple[str, ...]
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        streams: Mapping[str, DataFrame],
        interval: str | None = None,
        num_partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, such as '1 minute'. If omitted, process the available data and stop.

        ``num_partitions`` sets the number of state partitions and cannot be changed after the first run. The default is
        at most one per core: state is on disk, and every task reports a metric for every partition to the driver, so
        the reporting overhead is quadratic in the partition count.
        """
        if not num_partitions and self.keeps_state:
            num_partitions = min(
                get_shuffle_partitions(self.spark),
                self.spark.sparkContext.defaultParallelism,
            )
        writer = self._writer(
            {artifact: streams[artifact] for artifact in self.artifacts}
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        )
        with temporary_settings(self.spark, _STATE_STORE_CONF | partition_conf):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output of the batches committed so far."""

    @abstractmethod
    def _writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        """Build the streaming query and configure its sink, without starting it."""


class MergingStreamJob(StreamJob):
    """Base class for jobs whose batches overwrite a stored table, either in full or per datasource."""

    schema: StructType
    output_mode = "update"

    @property
    def table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/table", self.schema, owners=["datasource"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        return (
            self._updates(labelled(streams))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )

    def _run_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that each action on it does not reread its files and reload its state.
        with scratch_scope():
            self._merge(materialize(updates_df), batch_id)

    @abstractmethod
    def _updates(self, uploads_df: DataFrame) -> DataFrame:
        """Apply the stateful transformation that turns the labelled upload stream into a stream of updates."""

    @abstractmethod
    def _merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge one batch of updates into the table. The last batch may be replayed after a restart."""
