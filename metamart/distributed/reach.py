"""Per-vertex reachability statistics for a directed graph, computed without materializing the transitive closure.

Runs a bit-parallel breadth-first search (BFS) backwards from blocks of 64 targets, with one 64-bit mask per vertex.
Only the frontier is expanded, so the cost of a search is bounded by the edges it traverses.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
)

from metamart.distributed.ordering import with_global_row_number
from metamart.session import get_shuffle_partitions
from metamart.storage.scratch import materialize

# Pickle ``_search_block`` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Graphs with up to this many edges (tens of megabytes) are replicated to every task. Does not affect the result.
MAX_REPLICATED_EDGES = 1_000_000

_BLOCK_BITS = 64
_TOTALS_SCHEMA = "number long, reached_by long, weight long, max_distance long"


def reachability_totals(
    edges: DataFrame,
    weights: DataFrame,
    max_replicated_edges: int = MAX_REPLICATED_EDGES,
) -> DataFrame:
    """Return ``(vertex, reached_by, weight, max_distance)`` per vertex reachable from others via ``(src, dst)`` edges.

    ``reached_by`` counts the other vertices that reach it, ``weight`` sums their ``(vertex, weight)`` rows, and
    ``max_distance`` is the longest of their shortest paths to it.
    """
    edges = materialize(edges.filter("src != dst").select("src", "dst").distinct())
    endpoints = edges.selectExpr("dst as vertex", "false as unreached").union(
        edges.selectExpr("src", "true")
    )
    vertices = (
        endpoints.groupBy("vertex")
        .agg(F.min("unreached").alias("unreached"))
        .join(weights, "vertex", "left")
    )
    numbered = with_global_row_number(
        vertices.fillna(0, "weight"), ["unreached", "vertex"], "number"
    )
    vertices = materialize(numbered.withColumn("number", col("number") - 1))
    vertex_index = vertices.select("vertex", "number")
    links = (
        edges.join(vertex_index.toDF("src", "tail"), "src")
        .join(vertex_index.toDF("dst", "head"), "dst")
        .drop("src", "dst")
    )
    search = (
        _search_in_tasks if edges.count() <= max_replicated_edges else _search_by_joins
    )
    return (
        search(links, vertices)
        .join(vertex_index, "number")
        .select("vertex", "reached_by", "weight", "max_distance")
    )


def _search_in_tasks(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Replicate the graph to each task through a shuffle, then run a full in-memory BFS on the task's target blocks."""
    spark = links.sparkSession
    num_targets = vertices.filter("not unreached").count()
    num_partitions = max(
        1,
        min(
            get_shuffle_partitions(spark),
            spark.sparkContext.defaultParallelism,
            num_targets // _BLOCK_BITS,
        ),
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        edges = table.select(["head", "tail"]).drop_null().sort_by("head")
        weights = (
            table.select(["number", "weight"])
            .drop_null()
            .sort_by("number")["weight"]
            .to_numpy()
        )
        tails = edges["tail"].to_numpy()
        offsets = np.searchsorted(edges["head"].to_numpy(), np.arange(len(weights) + 1))
        for block_start in range(
            table["piece"][0].as_py() * _BLOCK_BITS,
            num_targets,
            num_partitions * _BLOCK_BITS,
        ):
            yield _search_block(
                np.arange(block_start, min(block_start + _BLOCK_BITS, num_targets)),
                offsets,
                tails,
                weights,
            )

    return (
        links.unionByName(vertices.select("number", "weight"), allowMissingColumns=True)
        .withColumn("piece", explode(sequence(lit(0), lit(num_partitions - 1))))
        .repartitionById(num_partitions, "piece")
        .mapInArrow(search_partition, _TOTALS_SCHEMA)
    )


def _search_block(
    targets: np.ndarray, offsets: np.ndarray, tails: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    target_bits = np.uint64(1) << np.arange(len(targets), dtype=np.uint64)
    visited = np.zeros(len(weights), np.uint64)
    max_distance = np.zeros(len(targets), np.int64)
    frontier = targets
    frontier_bits = target_bits
    distance = 0
    while len(frontier):
        visited[frontier] |= frontier_bits
        max_distance[target_bits & np.bitwise_or.reduce(frontier_bits) != 0] = distance
        degrees = offsets[frontier + 1] - offsets[frontier]
        edge_indices = np.arange(degrees.sum()) + np.repeat(
            offsets[frontier] - degrees.cumsum() + degrees, degrees
        )
        neighbours, inverse_indices = np.unique(
            tails[edge_indices], return_inverse=True
        )
        next_bits = np.zeros(len(neighbours), np.uint64)
        np.bitwise_or.at(next_bits, inverse_indices, np.repeat(frontier_bits, degrees))
        next_bits &= ~visited[neighbours]
        frontier = neighbours[next_bits != 0]
        frontier_bits = next_bits[next_bits != 0]
        distance = distance + 1
    visited[targets] ^= target_bits
    masks, weights = visited[visited != 0], weights[visited != 0]
    reached_by, weight = zip(
        *(
            (len(matched), matched.sum())
            for matched in (weights[masks & bit != 0] for bit in target_bits)
        )
    )
    return pa.record_batch(
        {
            "number": targets,
            "reached_by": reached_by,
            "weight": weight,
            "max_distance": max_distance,
        }
    )


def _search_by_joins(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Run the BFS for all blocks at once, with one join per level.

    The state has one row per ``(number, block)``, with bitmasks for visited (``seen``) and frontier (``fresh``).
    """
    links = materialize(links)
    target_bit = f"shiftleft(1L, int(number % {_BLOCK_BITS}))"
    state = vertices.filter("not unreached").selectExpr(
        "number", f"number div {_BLOCK_BITS} as block", target_bit, target_bit
    )
    state = state.toDF("number", "block", "seen", "fresh")
    levels = []
    for distance in count():
        frontier = state.filter("fresh != 0")
        active_blocks = frontier.groupBy("block").agg(
            bit_or("fresh").alias("bits"), lit(distance).alias("distance")
        )
        levels.append(materialize(active_blocks))
        if levels[-1].isEmpty():
            break
        messages = frontier.join(links, col("number") == col("head")).selectExpr(
            "tail", "block", "0L", "fresh"
        )
        grouped = (
            state.withColumn("fresh", lit(0)).union(messages).groupBy("number", "block")
        )
        visited = bit_or("seen")
        incoming_bits = bit_or("fresh")
        frontier_bits = incoming_bits.bitwiseAND(bitwise_not(visited))
        state = materialize(
            grouped.agg(
                visited.bitwiseOR(incoming_bits).alias("seen"),
                frontier_bits.alias("fresh"),
            )
        )

    def aggregate_per_target(df: DataFrame, **aggregates) -> DataFrame:
        def aggregate_bit(bit: int) -> Column:
            return struct(
                *(
                    aggregate(bit).cast("long").alias(name)
                    for name, aggregate in aggregates.items()
                )
            )

        blocks = df.groupBy("block").agg(
            array(*map(aggregate_bit, range(_BLOCK_BITS))).alias("totals")
        )
        return blocks.select("block", posexplode("totals")).selectExpr(
            f"block * {_BLOCK_BITS} + pos as number", "col.*"
        )

    state_without_self = state.withColumn(
        "seen",
        expr(f"if(number div {_BLOCK_BITS} = block, seen & ~{target_bit}, seen)"),
    )
    totals = aggregate_per_target(
        state_without_self.join(vertices.select("number", "weight"), "number"),
        reached_by=lambda bit: expr(f"sum(getbit(seen, {bit}))"),
        weight=lambda bit: expr(f"sum(getbit(seen, {bit}) * weight)"),
    )
    all_levels = reduce(DataFrame.union, levels)
    max_distances = aggregate_per_target(
        all_levels,
        max_distance=lambda bit: expr(f"max(getbit(bits, {bit}) * distance)"),
    )
    return totals.filter("reached_by > 0").join(max_distances, "number")
