"""Sessionization of uploads into bursts, so that a rebuild can run once per burst instead of once per file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from metamart.functions.time import MINUTE, elapsed_micros, time_bucket
from metamart.schemas import parse_schema
from metamart.sources.documents import ARTIFACTS
from metamart.streaming.job import MergingStreamJob

# Session gap: a longer interval between a datasource's consecutive uploads starts a new burst.
MAX_GAP = 30 * MINUTE

_COUNT_COLUMNS = {f"{artifact}_count": artifact for artifact in ARTIFACTS}


class UploadBurstStream(MergingStreamJob):
    """Maintains each datasource's bursts and their upload counts. A late upload can extend a burst or merge two.

    Spark's session windows either require a watermark, which would drop late uploads, or emit every session in every
    batch. Streaming state is therefore used only for deduplication, and each batch is merged into the stored bursts of
    its datasources.
    """

    artifacts = ARTIFACTS
    schema = parse_schema(
        "datasource first_at:timestamp last_at:timestamp manifest_count:long catalog_count:long descriptor_count:long"
    )

    def _updates(self, uploads_df: DataFrame) -> DataFrame:
        return uploads_df.drop("body", "received_at").dropDuplicates(
            ["artifact", "upload_id"]
        )

    def _merge(self, updates_df: DataFrame, batch_id: int) -> None:
        # Skip replayed batches. Each batch commits exactly one version, so the version shows whether it was applied.
        if self.table.version() > batch_id:
            return
        new_spans_df = _aggregate_spans(updates_df)
        existing_bursts_df = self.table.read().join(
            new_spans_df, "datasource", "left_semi"
        )
        self.table.merge(
            _merge_spans_into_bursts(existing_bursts_df.unionByName(new_spans_df)),
            remove=new_spans_df.select("datasource").distinct(),
        )


def _aggregate_spans(uploads_df: DataFrame) -> DataFrame:
    """Pre-aggregate uploads into one span per datasource and ``MAX_GAP`` time bucket.

    Uploads in the same bucket always belong to the same burst, so even the busiest datasource yields few spans.
    """
    count_exprs = (
        count_if(col("artifact") == artifact).alias(name)
        for name, artifact in _COUNT_COLUMNS.items()
    )
    return (
        uploads_df.groupBy(
            "datasource", time_bucket("uploaded_at", MAX_GAP).alias("slot")
        )
        .agg(
            F.min("uploaded_at").alias("first_at"),
            F.max("uploaded_at").alias("last_at"),
            *count_exprs,
        )
        .drop("slot")
    )


def _merge_spans_into_bursts(spans_df: DataFrame) -> DataFrame:
    """Merge spans that overlap or are at most ``MAX_GAP`` apart."""
    window = Window.partitionBy("datasource").orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        spans_df.withColumn(
            "follows_gap", elapsed_micros(previous_max_end, "first_at") > MAX_GAP
        )
        .withColumn("burst", count_if("follows_gap").over(window))
        .groupBy("datasource", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_exprs,
        )
        .drop("burst")
    )
