"""In-memory traversals of many independent graphs, each derived from a single document.

A dataset's lineage graph is self-contained and arrives as one row: ``datasource`` and ``parents``, a map from child
id to parent ids. Traversing that row inside a task takes one pass at any depth, whereas joins would shuffle all
datasets once per level. Graphs that span datasets have no such size bound; see ``metamart.distributed.graph`` for those.

Spark estimates a traversal's output size from its input, which may be far smaller. Use a join hint to keep the output
from being broadcast in inner joins.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from itertools import batched, count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    ceil,
    col,
    least,
    lit,
    posexplode,
    size,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metamart.schemas import parse_schema
from metamart.session import get_shuffle_partitions

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of (start, vertex) pairs per split. Each split gets its own copy of the graph.
PAIRS_PER_SPLIT = 1_000_000

AdjacencyMap = dict[str, set[str]]


def find_ancestors(graphs: DataFrame) -> DataFrame:
    """Return ``(datasource, start_id, reached_id, distance)`` per ancestor of each id in ``starts``, except itself."""

    def traverse(parents: AdjacencyMap, starts: list[str]) -> Iterator[tuple]:
        for start in starts:
            for distance, layer in enumerate(_bfs_layers(parents, [start], set()), 1):
                yield from ((start, vertex, distance) for vertex in layer)

    return _flat_map_graphs(
        _split_start_vertices(graphs),
        traverse,
        parse_schema("datasource start_id reached_id distance:int"),
    )


def totals_by_label(graphs: DataFrame, upward: bool) -> DataFrame:
    """Aggregate the ancestors (if ``upward``) or descendants of each id in ``starts`` by label, excluding the id itself.

    Emits one row per start and label, never one per reached id. ``labels`` maps ids to labels; unmapped ids get a null
    label. Each row has the ``id_count``, the ``nearest_id`` (the smallest id at the minimum ``distance``) and the
    ``max_distance``.
    """

    def traverse(
        parents: AdjacencyMap, starts: list[str], labels: list[tuple]
    ) -> Iterator[tuple]:
        neighbours = parents if upward else _reverse_graph(parents)
        get_label = dict(labels).get
        for start in starts:
            stats_by_label = {}
            for distance, layer in enumerate(
                _bfs_layers(neighbours, [start], set()), 1
            ):
                for vertex in sorted(layer):
                    stats = stats_by_label.setdefault(
                        get_label(vertex), [0, vertex, distance, distance]
                    )
                    stats[0], stats[3] = stats[0] + 1, distance
            yield from (
                (start, label, *stats) for label, stats in stats_by_label.items()
            )

    schema = parse_schema(
        "datasource start_id label id_count:long nearest_id distance:int max_distance:int"
    )
    return _flat_map_graphs(_split_start_vertices(graphs, "labels"), traverse, schema)


def find_ancestors_of_any(graphs: DataFrame) -> DataFrame:
    """Return ``(datasource, unique_id)`` for each id that is an ancestor of any id in ``starts`` other than itself."""

    def traverse(parents: AdjacencyMap, starts: list[str]) -> Iterator[tuple]:
        # Tracking two distinct starts per vertex is enough, since at least one of them is not the vertex itself.
        reached_from = defaultdict(set)
        stack = [(start, start) for start in starts]
        while stack:
            vertex, start = stack.pop()
            for parent in parents.get(vertex, ()):
                if start not in reached_from[parent] and len(reached_from[parent]) < 2:
                    reached_from[parent].add(start)
                    stack.append((parent, start))
        return (
            (vertex,)
            for vertex, start_ids in reached_from.items()
            if start_ids != {vertex}
        )

    return _flat_map_graphs(
        graphs.select("datasource", "parents", "starts"),
        traverse,
        parse_schema("datasource unique_id"),
    )


def topological_levels(graphs: DataFrame) -> DataFrame:
    """Return ``(datasource, unique_id, level)`` for each id that has parents.

    ``level`` is the length of the longest path to a root, or null if the id is in or downstream of a cycle.
    """

    def traverse(parents: AdjacencyMap) -> Iterator[tuple]:
        sorter, levels = TopologicalSorter(parents), {}
        with suppress(CycleError):
            sorter.prepare()
        for level, ready in zip(count(), iter(sorter.get_ready, ())):
            levels.update(dict.fromkeys(ready, level))
            sorter.done(*ready)
        return ((vertex, levels.get(vertex)) for vertex in parents)

    schema = parse_schema("datasource unique_id level:int")
    return _flat_map_graphs(graphs.select("datasource", "parents"), traverse, schema)


def find_cycles(graphs: DataFrame) -> DataFrame:
    """Return ``(datasource, unique_id, cycle_id, cycle_size)`` for each id in a cycle.

    Each cycle is reported as its strongly connected component, found with Kosaraju's algorithm.
    """

    def traverse(parents: AdjacencyMap) -> Iterator[tuple]:
        children, visited = _reverse_graph(parents), set()
        for root in reversed(_dfs_postorder(parents)):
            if root not in visited:
                component = {root}.union(*_bfs_layers(children, [root], visited))
                if len(component) > 1 or root in parents.get(root, ()):
                    cycle_id = min(component)
                    yield from (
                        (vertex, cycle_id, len(component)) for vertex in component
                    )

    schema = parse_schema("datasource unique_id cycle_id cycle_size:long")
    return _flat_map_graphs(graphs.select("datasource", "parents"), traverse, schema)


def flat_map_datasets(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Call ``func`` with each row's values and stream its tuples in bounded batches.

    Each output tuple is prefixed with the value of the input row's first column.
    """
    arrow_schema = to_arrow_schema(schema)

    def iter_output_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*batch.columns):
                values = [value.as_py() for value in row]
                yield from ((values[0], *result) for result in func(*values))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_output_rows(batches), 50_000):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _split_start_vertices(graphs: DataFrame, *extra_cols: str) -> DataFrame:
    """Split a large graph's ``starts`` across tasks, since traversing from all of them can be quadratic in its size."""
    num_partitions = get_shuffle_partitions(graphs.sparkSession)
    num_pairs = size("starts").cast("long") * size("parents")
    split_starts = F.filter(
        "starts", lambda _, index: index % col("pieces") == col("piece")
    )
    return (
        graphs.select(
            "datasource",
            "parents",
            array_distinct("starts").alias("starts"),
            *extra_cols,
        )
        .withColumn(
            "pieces",
            least(
                ceil(zeroifnull(num_pairs) / PAIRS_PER_SPLIT), lit(num_partitions)
            ).cast("int"),
        )
        .select("*", posexplode(array_repeat(lit(0), "pieces")).alias("piece", "_"))
        .select(
            "datasource", "piece", "parents", split_starts.alias("starts"), *extra_cols
        )
        .repartition(num_partitions, "datasource", "piece")
        .drop("piece")
    )


def _flat_map_graphs(
    graphs: DataFrame, traverse: Callable[..., Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Apply ``traverse`` to each row's adjacency map and remaining collection columns, via ``flat_map_datasets``."""

    def traverse_row(
        _: str, parent_entries: list | None, *extra_collections: list | None
    ) -> Iterable[tuple]:
        parents = {
            child: set(ids) - {None} for child, ids in parent_entries or () if ids
        }
        return traverse(parents, *(values or () for values in extra_collections))

    return flat_map_datasets(graphs, traverse_row, schema)


def _bfs_layers(
    neighbours: AdjacencyMap, starts: Iterable[str], visited: set[str]
) -> Iterator[set[str]]:
    """Yield the unvisited vertices at distance 1, 2, 3... from ``starts``, updating ``visited`` in place."""
    layer = set(starts)
    visited |= layer
    while layer := {
        neighbour
        for vertex in layer
        for neighbour in neighbours.get(vertex, ())
        if neighbour not in visited
    }:
        visited |= layer
        yield layer


def _reverse_graph(neighbours: AdjacencyMap) -> AdjacencyMap:
    result = defaultdict(set)
    for vertex, adjacent in neighbours.items():
        for neighbour in adjacent:
            result[neighbour].add(vertex)
    return result


def _dfs_postorder(neighbours: AdjacencyMap) -> list[str]:
    """Return the vertices in depth-first post-order. Iterative, because paths can be thousands of edges long."""
    order = []
    visited = set()
    stack = [(None, iter(neighbours))]
    while stack:
        next_vertex = next(
            (neighbour for neighbour in stack[-1][1] if neighbour not in visited), None
        )
        if next_vertex is None:
            order.append(stack.pop()[0])
        else:
            visited.add(next_vertex)
            stack.append((next_vertex, iter(neighbours.get(next_vertex, ()))))
    return order[:-1]
