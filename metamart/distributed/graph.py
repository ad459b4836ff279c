"""Iterative algorithms for arbitrarily large graphs that span datasets.

Each iteration runs a few joins and aggregations and materializes the result to shared storage, so query plans stay
short and losing an executor costs at most one iteration.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from metamart.storage.scratch import materialize

# Pickle ``_local_components`` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_PER_CHECKPOINT = 4
_EDGES_AT_ONCE = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component)`` for undirected ``(src, dst)`` edges. A component's ID is one of its vertices.

    Each iteration contracts every vertex into the lowest-hash vertex it is known to be connected to. Using direct
    neighbours alone shrinks the graph by a constant factor, even if it is one long chain (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Also running union-find within each task eliminates most
    of the later iterations.
    """
    mappings = []
    edges = materialize(edges.select("src", "dst").distinct())
    while (edge_count := edges.count()) or not mappings:
        hashes = {
            f"{endpoint}_hash": xxhash64(lit(len(mappings)), endpoint)
            for endpoint in ("src", "dst")
        }
        coalesced = edges.coalesce(edge_count // _EDGES_AT_ONCE + 1)
        roots = coalesced.withColumns(hashes).mapInArrow(
            _local_components, "vertex string, hash long, leader string"
        )
        min_root = min_by("leader", struct("hash", "leader"))
        mapping = materialize(roots.groupBy("vertex").agg(min_root.alias("component")))
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("src", "a"), "src")
            .join(mapping.toDF("dst", "b"), "dst")
            .filter("a != b")
            .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
            .distinct()
        )

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("component", "final"), "component", "left")
        return joined.select(
            "vertex", coalesce("final", "component").alias("component")
        )

    return reduce(compose_mappings, reversed(mappings))


def page_rank(
    vertices: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(vertex, score)`` after a fixed number of iterations over distinct vertices and ``(src, dst)`` edges.

    Scores start uniform, and dangling vertices distribute their score across all vertices. Each iteration therefore
    adds the same teleport weight to every vertex, which then propagates along the edges. So only the flow of a unit
    weight is computed at each step. It soon drains from most of the graph, making later steps cheaper. The final scores
    are a weighted sum of these flows.
    """
    edge_weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    weighted_edges = materialize(edges.join(edge_weights, "src"))
    flow = vertices.select("vertex", lit(0).alias("step"), lit(1.0).alias("amount"))
    flows = [flow]
    for steps in batched(range(1, iterations + 1), _STEPS_PER_CHECKPOINT):
        pending_flows = []
        for step in steps:
            flow = (
                weighted_edges.join(flow.withColumnRenamed("vertex", "src"), "src")
                .groupBy(col("dst").alias("vertex"))
                .agg(
                    lit(step).alias("step"),
                    F.sum(col("amount") * col("share")).alias("amount"),
                )
            )
            pending_flows.append(flow)
        flows.append(materialize(reduce(DataFrame.union, pending_flows)))
        flow = flows[-1].filter(col("step") == steps[-1])
        if flow.isEmpty():
            break
    all_flows = reduce(DataFrame.union, flows)
    step_totals = dict(all_flows.groupBy("step").sum("amount").collect())
    weight = get(lit(_teleport_weights(step_totals, iterations)), "step")
    return all_flows.groupBy("vertex").agg(F.sum(weight * col("amount")).alias("score"))


def _local_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on bounded chunks of edges, mapping each vertex to its component's minimum ``(hash, vertex)``."""
    edges = (
        edge
        for batch in batches
        for edge in zip(*(column.to_pylist() for column in batch.columns))
    )
    for chunk in batched(edges, _EDGES_AT_ONCE):
        parents: dict[tuple, tuple] = {}
        for src, dst, src_hash, dst_hash in chunk:
            min_root, max_root = sorted(
                (
                    _find_root(parents, (src_hash, src)),
                    _find_root(parents, (dst_hash, dst)),
                )
            )
            parents[max_root] = min_root
        vertex_roots = [(vertex[1], *_find_root(parents, vertex)) for vertex in parents]
        yield pa.record_batch(
            list(zip(*vertex_roots)), names=["vertex", "hash", "leader"]
        )


def _find_root(parents: dict[tuple, tuple], vertex: tuple) -> tuple:
    """Find the root of a vertex in a union-find forest, using path halving."""
    while (parent := parents.setdefault(vertex, vertex)) != vertex:
        parents[vertex] = parents[parent]
        vertex = parents[parent]
    return vertex


def _teleport_weights(step_totals: dict[int, float], iterations: int) -> list[float]:
    """Return each iteration's teleport weight, latest first, chosen so that the iteration's scores sum to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * step_totals.get(step, 0.0)
            for step, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated_mass) / step_totals.get(0, 1.0))
    return weights
