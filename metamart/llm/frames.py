"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 32 << 20

_SAMPLE_BUCKETS = 1 << 40


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, since Python tasks require valid UTF-8."""
    return make_valid_utf8(text_or_empty()).alias("text")


def texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id`` as a long, ``valid_utf8_text`` and ``extra_cols``, to avoid column name collisions."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text(), *extra_cols
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the JSON size is at most ``MAX_BROADCAST_BYTES``, to avoid shuffling a joined corpus."""
    [size_bytes] = df.agg(zeroifnull(F.sum(octet_length(to_json(struct("*")))))).first()
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def text_key() -> Column:
    """Return a 128-bit hash of the text. With ``doc_id`` it identifies a document even if ids are null or duplicated."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def join_on_text_key(
    df: DataFrame, key: Column, annotations_df: DataFrame, how: str
) -> DataFrame:
    """Join the materialized ``annotations_df`` on ``doc_id`` and ``text_key``. ``key`` is the text key of ``df``.

    The columns of ``df`` are packed into a struct during the join to avoid name collisions.
    """
    packed_df = df.select(
        struct("*").alias("row"), col("doc_id").alias("row_id"), key.alias("row_key")
    )
    join_condition = col("row_id").eqNullSafe(col("doc_id")) & (
        col("row_key") == col("text_key")
    )
    joined_df = packed_df.join(broadcast_if_small(annotations_df), join_condition, how)
    return joined_df.select(
        "row.*", *joined_df.drop(*packed_df.columns, "doc_id", "text_key").columns
    )


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` per document, dropping nulls and non-binary labels. Conflicts resolve to 1."""
    typed_df = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("label").cast("int").alias("label"),
    )
    return (
        typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def training_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest ``doc_id`` hashes, independent of partitioning.

    Prefiltering on the hash leaves slightly more than ``max_rows`` rows, which keeps the sort small.
    """
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLE_BUCKETS))
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(bucket < int(fraction * _SAMPLE_BUCKETS))
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A projection does not guarantee this: the optimizer may inline it into a lambda, which re-evaluates it per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    return let(
        values,
        lambda arr: aggregate(
            index_range(ceil(log2(size(arr))).cast("int")), arr, scan_step
        ),
    )
