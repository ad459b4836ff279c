"""Streaming aggregation of daily upload activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, octet_length, when, zeroifnull

from metamart.functions.collections import unpivot_values
from metamart.functions.time import HOUR, elapsed_micros, utc_date
from metamart.schemas import parse_schema
from metamart.sources.documents import ARTIFACTS
from metamart.streaming.job import MergingStreamJob

# An upload is late if it is received more than this long after its event time.
LATENESS_THRESHOLD = HOUR


class UploadActivityStream(MergingStreamJob):
    """Counts uploads, distinct datasources, deletions, late arrivals and bytes per artifact and UTC date."""

    artifacts = ARTIFACTS
    # The table grows by only three rows a day, so each batch overwrites it in full.
    output_mode = "complete"
    schema = parse_schema(
        "artifact upload_date:date upload_count:long datasource_count:long deleted_count:long late_count:long"
        " body_bytes:long"
    )

    def _updates(self, uploads_df: DataFrame) -> DataFrame:
        """Aggregate the daily totals.

        Streaming queries do not support distinct counts, so each row is unpivoted into two: one for its upload ID and
        one for its datasource. A single deduplication then covers both, and the remaining rows are counted.
        """
        unpivoted_keys = unpivot_values(
            upload=col("upload_id").cast("string"), datasource="datasource"
        )
        is_upload = col("kind") == "upload"
        return (
            uploads_df.select(
                "artifact",
                utc_date("uploaded_at").alias("upload_date"),
                octet_length("body").alias("bytes"),
                (
                    elapsed_micros("uploaded_at", "received_at") > LATENESS_THRESHOLD
                ).alias("is_late"),
                unpivoted_keys.alias("kind", "sighted"),
            )
            .dropDuplicates(["artifact", "upload_date", "kind", "sighted"])
            .groupBy("artifact", "upload_date")
            .agg(
                count_if(is_upload).alias("upload_count"),
                count_if(~is_upload).alias("datasource_count"),
                count_if(is_upload & isnull("bytes")).alias("deleted_count"),
                count_if(is_upload & col("is_late")).alias("late_count"),
                zeroifnull(F.sum(when(is_upload, col("bytes")))).alias("body_bytes"),
            )
        )

    def _merge(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.replace(updates_df)
