"""Stream-stream join that detects when a run's manifest and catalog have both arrived and its dataset can be rebuilt."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest
from pyspark.sql.streaming import DataStreamWriter

from metamart.functions.time import HOUR, elapsed_micros, time_bucket
from metamart.functions.variant import get
from metamart.schemas import parse_schema
from metamart.sources.documents import CATALOG, MANIFEST, parse_readable_files
from metamart.storage.filesystem import HadoopFolder, empty_dataframe
from metamart.streaming.job import StreamJob

# Maximum time between a run's manifest and catalog uploads.
MAX_PAIR_GAP = HOUR

PAIR_SCHEMA = parse_schema(
    "manifest_upload_id:long catalog_upload_id:long datasource invocation_id ready_at:timestamp"
)


class RunPairingStream(StreamJob):
    """Joins readable manifest and catalog uploads from the same run and appends each pair to a table exactly once."""

    artifacts = (MANIFEST, CATALOG)

    def read(self) -> DataFrame:
        if not HadoopFolder(self.spark, self._table_path).exists():
            return empty_dataframe(self.spark, PAIR_SCHEMA)
        return self.spark.read.schema(PAIR_SCHEMA).parquet(self._table_path)

    @property
    def _table_path(self) -> str:
        return f"{self.folder}/table"

    def _writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        # Include the time bucket in the join key to avoid a hot key when a producer reuses an invocation ID.
        bucket = time_bucket("manifest_at", MAX_PAIR_GAP)
        manifests_df = _extract_run_uploads(streams, MANIFEST).withColumn(
            "slot", explode(array(bucket - 1, bucket, bucket + 1))
        )
        catalogs_df = _extract_run_uploads(streams, CATALOG).withColumn(
            "slot", time_bucket("catalog_at", MAX_PAIR_GAP)
        )
        pairs_df = (
            manifests_df.join(catalogs_df, ["datasource", "invocation_id", "slot"])
            .filter(F.abs(elapsed_micros("manifest_at", "catalog_at")) <= MAX_PAIR_GAP)
            .withColumn("ready_at", greatest("manifest_at", "catalog_at"))
        )
        return (
            pairs_df.select(*PAIR_SCHEMA.names)
            .writeStream.format("parquet")
            .option("path", self._table_path)
        )


def _extract_run_uploads(streams: Mapping[str, DataFrame], artifact: str) -> DataFrame:
    """Return deduplicated uploads that have an invocation ID. Bodies are dropped first to keep them out of state."""
    runs_df = parse_readable_files(streams[artifact], artifact).select(
        col("upload_id").alias(f"{artifact}_upload_id"),
        "datasource",
        get("document", "metadata.invocation_id").alias("invocation_id"),
        col("uploaded_at").alias(f"{artifact}_at"),
    )
    return runs_df.filter("invocation_id is not null").dropDuplicates(
        [f"{artifact}_upload_id"]
    )
