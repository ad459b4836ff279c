"""Order-dependent computations that never sort a whole group, or the whole table, in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from metamart.distributed.joins import lookup_join
from metamart.storage.scratch import materialize

LARGE_GROUP_ROWS = 10_000


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row in ascending ``order_by`` (nulls last). Reduces before the shuffle.

    The result stays partitioned by the key, so a join on it does not shuffle the rows again.
    """
    reverse_rank = row_number().over(
        Window.partitionBy(key).orderBy(*map(desc_nulls_first, order_by))
    )
    return (
        df.withColumn("_from_end", reverse_rank)
        .filter("_from_end = 1")
        .drop("_from_end")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number across the whole DataFrame.

    The rows are sorted across partitions and materialized, which fixes each row's partition and position. Offsets are
    then computed from a cumulative sum of the partition sizes and broadcast.
    """
    position_cols = {
        "_partition": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy("_partition").agg(
        count("*").alias("size"), F.min("_place").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_partition")) - col("size")
    offsets = partition_stats.select(
        "_partition", (rows_before - col("first") + 1).alias("_shift")
    )
    numbered = sorted_df.join(broadcast(offsets), "_partition").withColumn(
        output_col, col("_place") + col("_shift")
    )
    return numbered.drop("_partition", "_place", "_shift")


def with_group_row_number(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    large: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based row number per non-null ``key``. ``df`` is read several times, so it should be cheap to compute.

    A window processes each group in a single task, so it is only used for groups of up to ``large`` rows. Larger groups
    are numbered with a global sort and then offset so that each starts at 1.
    """

    def number_with_window(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumn(
            output_col,
            row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("long"),
        )

    large_keys = df.groupBy(key).count().filter(col("count") > large)
    if large_keys.isEmpty():
        return number_with_window(df)
    large_keys = materialize(large_keys)
    numbered = with_global_row_number(
        df.join(large_keys, key, "left_semi"), [key, *order_by], output_col
    )
    offsets = numbered.groupBy(key).agg(F.min(output_col).alias("_start"))
    renumbered = lookup_join(numbered, offsets, key).withColumn(
        output_col, col(output_col) - col("_start") + 1
    )
    return number_with_window(df.join(large_keys, key, "left_anti")).unionByName(
        renumbered.drop("_start")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding, or all following, rows of a group.

    ``combine`` combines two partial results, and ``merge`` is the aggregate function for a column of partial results.
    """

    aggregate: Column
    combine: Callable[[Column, Column], Column]
    merge: Callable[[str], Column]
    looks_ahead: bool = False


def count_before(condition: Column) -> RunningAggregate:
    """Build a running count of the preceding rows that satisfy the condition."""
    return RunningAggregate(
        count_if(condition),
        lambda in_slice, other_slices: in_slice + coalesce(other_slices, lit(0)),
        F.sum,
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(F.max(value), greatest, F.max)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over the following rows, ignoring nulls."""
    return RunningAggregate(F.min(value), least, F.min, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[str],
    only_keys: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates equivalent to a window partitioned by ``keys`` and ordered by ``slice_by``, ``order_by``.

    A plain window processes each group in a single task. Here groups are split into slices, and each slice is combined
    with the partial aggregates of the others, taken from a summary with one row per slice. ``only_keys`` filters that
    summary, because joining it to the input rows would be skewed. Keys and slices must not be null. ``df`` is read
    twice, so it should be cheap to compute.
    """
    sliced = df.withColumn("_slice", slice_by)
    slice_keys = [*keys, "_slice"]
    summary = sliced.groupBy(*slice_keys).agg(
        *(spec.aggregate.alias(name) for name, spec in aggregates.items())
    )
    if only_keys is not None:
        summary = summary.join(only_keys, list(keys), "left_semi")
    other_slices = summary.withColumns(
        {
            name: spec.merge(name).over(_exclusive_window(keys, ["_slice"], spec))
            for name, spec in aggregates.items()
        }
    )
    result_cols = {
        name: spec.combine(
            spec.aggregate.over(_exclusive_window(slice_keys, order_by, spec)),
            col(name),
        )
        for name, spec in aggregates.items()
    }
    return sliced.join(other_slices, slice_keys).withColumns(result_cols).drop("_slice")


def _exclusive_window(
    keys: Sequence[str], order_by: Sequence[str], spec: RunningAggregate
) -> WindowSpec:
    # Look ahead by reversing the sort order, because Spark recomputes an unbounded following frame for every row.
    direction = desc if spec.looks_ahead else asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
