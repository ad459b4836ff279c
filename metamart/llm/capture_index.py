"""A global index of web archives by URL key and timestamp, built with a distributed external merge sort.

Tasks read the archives and materialize their captures as locally sorted runs. Sampled range bounds partition the key
space into ranges of bounded size, and every run is split at the same bounds. Each range is then produced by a k-way
merge of the run slices using a loser tree. The sort key includes the capture's location in its archive, so even a
single URL with many captures can be split across ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    split,
    xxhash64,
)

from metamart.llm.loser_tree import merge_sorted
from metamart.llm.warc import iter_archive_names, archive_records, repartition_archives
from metamart.llm.warc_records import url_key
from metamart.storage.scratch import materialize

CAPTURES_PER_RUN = 100_000
CAPTURES_PER_RANGE = 100_000

# Schema of an index line. Fields are space-separated, with "-" for null. Lines are sorted lexicographically.
FIELDS = {
    "url_key": "string",
    "timestamp": "string",
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "archive": "string",
    "offset": "long",
    "length": "long",
}

_SAMPLES_PER_RANGE = 64
_LINES_PER_BATCH = 10_000
_ESCAPES = {code: f"%{code:02X}" for code in range(ord(" ") + 1)}
_DATE_PUNCTUATION = str.maketrans("", "", "-T:Z")


def index_archives(
    manifest: DataFrame,
    run_captures: int = CAPTURES_PER_RUN,
    range_captures: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Return the ``FIELDS`` of every capture in the manifest's archives, with ``(key_range, position)`` as sort key."""
    merged_df = merge_runs(
        materialize(build_sorted_runs(manifest, run_captures)), range_captures
    )
    split_df = merged_df.select(
        "key_range", "position", split("line", " ").alias("parts")
    )
    values = (nullif(col("parts")[i], lit("-")) for i in range(len(FIELDS)))
    fields = (
        value.cast(data_type).alias(name)
        for value, (name, data_type) in zip(values, FIELDS.items())
    )
    return split_df.select("key_range", "position", *fields)


def capture_histories(index_df: DataFrame) -> DataFrame:
    """Aggregate by URL key: first and last capture time, and counts of captures, revisits and distinct payloads."""
    return index_df.groupBy("url_key").agg(
        F.min("timestamp").alias("first_capture"),
        F.max("timestamp").alias("last_capture"),
        count("*").alias("n_captures"),
        count_if(col("record_type") == "revisit").alias("n_revisits"),
        count_distinct("payload_digest").alias("n_versions"),
    )


def build_sorted_runs(
    manifest: DataFrame, run_captures: int = CAPTURES_PER_RUN
) -> DataFrame:
    """Return one index ``line`` per capture, in sorted runs of at most ``run_captures`` lines."""

    def read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in iter_archive_names(batches):
            for run in batched(
                map(_format_index_line, archive_records(archive)), run_captures
            ):
                yield pa.record_batch({"line": sorted(run)})

    return repartition_archives(manifest).mapInArrow(read_archives, "line string")


def merge_runs(
    runs_df: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Merge materialized runs into ``(key_range, position, line)``, with one partition per range.

    Whole run slices are shuffled rather than individual lines.
    """
    range_bounds = _sample_range_bounds(runs_df, range_captures)

    def split_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lines = batch["line"].to_pylist()
            range_ids = [bisect_right(range_bounds, line) for line in lines]
            starts = [
                i
                for i in range(len(lines))
                if not i or range_ids[i] != range_ids[i - 1] or lines[i] < lines[i - 1]
            ]
            slices = pa.ListArray.from_arrays([*starts, len(lines)], batch["line"])
            yield pa.record_batch(
                {"key_range": [range_ids[i] for i in starts], "lines": slices}
            )

    def merge_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [row for batch in batches for row in batch.to_pylist()]
        for numbered_lines in batched(
            enumerate(merge_sorted(row["lines"] for row in slices)), _LINES_PER_BATCH
        ):
            positions, lines = zip(*numbered_lines)
            key_range = pa.repeat(slices[0]["key_range"], len(lines))
            yield pa.record_batch(
                {"key_range": key_range, "position": positions, "line": lines}
            )

    slices_df = runs_df.mapInArrow(split_runs, "key_range long, lines array<string>")
    partitioned_df = slices_df.repartitionById(
        len(range_bounds) + 1, col("key_range").cast("int")
    )
    return partitioned_df.mapInArrow(
        merge_slices, "key_range long, position long, line string"
    )


def _sample_range_bounds(runs_df: DataFrame, range_captures: int) -> list[str]:
    """Pick evenly spaced bounds from a sorted sample: about one per ``range_captures`` lines, at least one per core."""
    num_lines = runs_df.count()
    num_ranges = max(
        math.ceil(num_lines / range_captures),
        runs_df.sparkSession.sparkContext.defaultParallelism,
    )
    sample_modulus = max(num_lines // (num_ranges * _SAMPLES_PER_RANGE), 1)
    step = max(num_lines // (sample_modulus * num_ranges), 1)
    sample_df = runs_df.filter(
        pmod(xxhash64("line"), lit(sample_modulus)) == 0
    ).orderBy("line")
    numbered_df = sample_df.withColumn("place", monotonically_increasing_id())
    return sorted(
        row.line for row in numbered_df.filter(col("place") % step == 0).collect()
    )[1:]


def _format_index_line(record: dict) -> str:
    sort_keys = {
        "url_key": url_key(record["url"]),
        "timestamp": record["captured_at"].translate(_DATE_PUNCTUATION),
    }
    values = [
        str(value) if value is not None else "-"
        for value in itemgetter(*FIELDS)(record | sort_keys)
    ]
    return " ".join(
        text if text.isprintable() and " " not in text else text.translate(_ESCAPES)
        for text in values
    )
