"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from metamart.session import get_shuffle_partitions
from metamart.storage.scratch import materialize

TILE_ROWS = 500
# Maximum number of key hashes (eight bytes each) to broadcast.
MAX_BROADCAST_HASHES = 2_000_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed keys to a computed lookup table that has few rows per key.

    The lookup table is materialized first. Spark then broadcasts it if its actual size allows, and otherwise splits
    the skewed partitions, which it cannot do when an aggregate or a window feeds the join directly.
    """
    return df.join(materialize(lookup), keys, how)


def split_by_key_hash(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key ``xxhash64`` may be in the single-column ``hashes`` and the rest, without a shuffle.

    This pre-filter lets the rest skip a join or aggregation that affects few keys. That step must still run on the
    first DataFrame and match keys exactly, because hashes can collide and, if there are too many to broadcast, the
    first DataFrame contains all rows. Each output scans the input separately.
    """
    hashes = materialize(hashes.toDF("_hash"))
    if hashes.count() > MAX_BROADCAST_HASHES:
        return df, df.limit(0)
    broadcast_hashes = broadcast(hashes)
    condition = xxhash64(*keys) == col("_hash")
    return df.join(broadcast_hashes, condition, "left_semi"), df.join(
        broadcast_hashes, condition, "left_anti"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, spreading each hot key's output across many tasks.

    Adaptive query execution detects skew by input size, so it misses a key whose few megabytes of input produce
    billions of rows. Here each side of a hot key is salted into bands of about ``tile_rows`` rows, and each pair of
    left and right bands is joined as a separate tile. Other keys form a single tile and are not replicated.

    Both sides are read twice, so pass DataFrames that are cheap to compute.
    """
    left, right, tile_keys = partition_into_tiles(left, right, keys, tile_rows)
    return left.join(right.hint("merge"), tile_keys).drop("_left_band", "_right_band")


def partition_into_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a ``tiled_join``, repartitioned by tile, and the key columns that identify a tile."""
    keys = list(keys)
    all_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    hot_keys = (
        all_keys.groupBy(*keys)
        .agg(
            ceil(count_if("is_left") / tile_rows).alias("_left_bands"),
            ceil(count_if(~col("is_left")) / tile_rows).alias("_right_bands"),
        )
        .filter("_left_bands > 1 or _right_bands > 1")
    )
    if not hot_keys.isEmpty():
        hot_keys = materialize(hot_keys)
        left = _assign_tiles(left, hot_keys, keys, own="left", other="right")
        right = _assign_tiles(right, hot_keys, keys, own="right", other="left")
        keys += ["_left_band", "_right_band"]
    # An explicit partition count stops adaptive query execution from coalescing the small inputs into a few tasks.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return (
        left.repartition(num_partitions, *keys),
        right.repartition(num_partitions, *keys),
        keys,
    )


def _assign_tiles(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row into one band of its own side, and replicate it for every band of the other side."""
    own_bands, other_bands = (
        greatest(f"_{side}_bands", lit(1)) for side in (own, other)
    )
    return (
        df.join(hot_keys, keys, "left")
        .withColumn(f"_{own}_band", pmod(xxhash64(*df.columns), own_bands))
        .withColumn(f"_{other}_band", explode(sequence(lit(0), other_bands - 1)))
        .drop("_left_bands", "_right_bands")
    )
