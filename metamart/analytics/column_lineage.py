"""Column-level lineage, derived from the models' SQL.

Spark parses every query into an outline and resolves its table names with joins. Each dataset's graph is then traversed
from a single row, whose size depends only on that dataset's SQL and the tables it references. Only the origin of each
lineage path is emitted. A large dataset's published columns are split across tasks, and each task resolves only the
models that it visits.
"""

import json
import sys
from collections.abc import Iterator
from functools import cache

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
)

from metamart.analytics import column_flow
from metamart.analytics.sql_reads import (
    node_sql,
    path_part,
    resolve_paths,
    sql_outlines,
)
from metamart.distributed import walks
from metamart.distributed.joins import lookup_join
from metamart.functions.text import fold
from metamart.functions.variant import Record
from metamart.operators.columns import COLUMN_KEY, PHYSICAL_COLUMN, column_list_field
from metamart.operators.flatten import (
    explode_materialized_section,
    extract_section_array,
)
from metamart.operators.lineage import extract_distinct_edges
from metamart.operators.nodes import IS_PUBLISHED_MODEL, NODE_KEY
from metamart.operators.sql_outline import SqlOutline
from metamart.schemas import parse_schema
from metamart.session import get_shuffle_partitions
from metamart.storage.scratch import materialize

# Pickle ``_trace_column_origins`` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ORIGIN_KEY = ["origin_datasource", "origin_id"]
_TARGET_KEY = ["target_datasource", "target_id"]
_COLUMN_ORIGINS_SCHEMA = parse_schema(
    "datasource unique_id column_name status origin_datasource origin_id origin_column distance:int"
)


def trace_column_lineage(
    manifests: DataFrame, catalogs: DataFrame, compiled_files: DataFrame | None = None
) -> DataFrame:
    """Trace each declared column of a published table to its origin columns, each with one ``status``.

    * 'source': a column of a raw source, with its observed type and the source's database;
    * 'other_dataset': a column of another dataset's node;
    * 'no_sql': a column of a seed or another node without SQL;
    * 'constant': a column with no input columns;
    * 'not_understood': a column whose SQL is invalid, does not produce it, or has an unknown or ambiguous reference.

    ``distance`` is the minimum number of table-to-table hops, or 0 if the published column is its own origin.
    """
    outlines = sql_outlines(manifests)
    nodes = explode_materialized_section(outlines, "nodes").filter(
        "resource_type is distinct from 'test'"
    )
    sources = explode_materialized_section(outlines, "sources")
    relations = nodes.unionByName(sources, allowMissingColumns=True)
    known_columns = materialize(_known_columns(relations, catalogs))
    sql = SqlOutline(node_sql(nodes, compiled_files))
    column_names = (
        known_columns.groupBy(*NODE_KEY)
        .agg(collect_list("column"))
        .toDF(*_TARGET_KEY, "column_names")
    )
    tables = materialize(
        _resolve_table_refs(materialize(sql.tables()), relations, outlines)
    )
    targets_by_dataset = lookup_join(
        tables.select("datasource", *_TARGET_KEY).distinct(), column_names, _TARGET_KEY
    ).groupBy("datasource")

    published_columns = when(expr(IS_PUBLISHED_MODEL), col("column_names")).alias(
        "published"
    )
    models = _assemble_models(
        nodes.select(*NODE_KEY, published_columns),
        sql.verdicts(),
        items=sql.items(),
        tables=tables,
    )
    model_list = collect_list(struct(*models.drop("datasource").columns)).alias(
        "models"
    )
    datasets = models.groupBy("datasource").agg(
        model_list, F.sum(array_size("published")).alias("starts")
    )
    datasets = datasets.join(
        targets_by_dataset.agg(
            collect_list(struct(*column_names.columns)).alias("held")
        ),
        "datasource",
        "left",
    )
    databases = sources.select(*NODE_KEY, "database").toDF(
        *_ORIGIN_KEY, "source_database"
    )
    return (
        walks.flat_map_datasets(
            _split_datasets(datasets), _trace_column_origins, _COLUMN_ORIGINS_SCHEMA
        )
        .withColumn("column", fold("origin_column"))
        .join(
            known_columns.toDF(*_ORIGIN_KEY, "column", "origin_type"),
            [*_ORIGIN_KEY, "column"],
            "left",
        )
        .join(databases, _ORIGIN_KEY, "left")
        .select(
            *COLUMN_KEY,
            "status",
            *_ORIGIN_KEY,
            "origin_column",
            "origin_type",
            "source_database",
            "distance",
        )
    )


def _assemble_models(
    nodes: DataFrame, validation_results: DataFrame, **segment_dfs: DataFrame
) -> DataFrame:
    """Attach each node's SQL validity and one array per entry of ``segment_dfs``, in one shuffle on datasource."""
    rows = nodes.unionByName(validation_results, allowMissingColumns=True)
    for name, segments in segment_dfs.items():
        segment_struct = struct("segment", *segments.drop(*NODE_KEY, "segment").columns)
        rows = rows.unionByName(
            segments.select(*NODE_KEY, segment_struct.alias(name)),
            allowMissingColumns=True,
        )
    first_values = (
        first(name, ignorenulls=True).alias(name) for name in ("published", "is_valid")
    )
    sorted_arrays = (sort_array(collect_list(name)).alias(name) for name in segment_dfs)
    return (
        rows.repartition("datasource")
        .groupBy(*NODE_KEY)
        .agg(*first_values, *sorted_arrays)
    )


def _known_columns(relations: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return the case-folded name (``column``) and observed type of each node or source column in either artifact."""
    record = Record(columns=column_list_field(PHYSICAL_COLUMN.only("catalog_type")))
    catalog_relations = concat(
        extract_section_array("nodes", record), extract_section_array("sources", record)
    )
    observed = catalogs.select("datasource", inline(catalog_relations)).select(
        *NODE_KEY, inline("columns")
    )
    declared = relations.select(*NODE_KEY, explode("column_names").alias("column_name"))
    return (
        observed.unionByName(declared, allowMissingColumns=True)
        .repartition(*NODE_KEY)
        .groupBy(*NODE_KEY, fold("column_name").alias("column"))
        .agg(F.min("catalog_type").alias("catalog_type"))
    )


def _resolve_table_refs(
    tables: DataFrame, relations: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Resolve each table reference to a case-insensitive match in the same manifest, else to the exact path match.

    A copied project still references the original's database, so local nodes take priority, declared parents first.
    """
    names = array_distinct(
        array(fold(coalesce("name", substring_index("own_id", ".", -1))), fold("alias"))
    )
    local_relations = relations.select(
        "datasource",
        col("unique_id").alias("own_id"),
        "name",
        "alias",
        "schema_name",
        "database",
    )
    local_relations = local_relations.withColumn("table", explode(names))
    parents = (
        extract_distinct_edges(outlines)
        .toDF(*NODE_KEY, "own_id")
        .withColumn("is_parent", lit(True))
    )
    qualifier_mismatch = (fold("schema_name") != fold(path_part(2))) | (
        fold("database") != fold(path_part(3))
    )
    match_criteria = (
        col("is_parent"),
        col("alias") == path_part(1),
        col("schema_name") == path_part(2),
    )
    sort_key = struct(
        *(~criterion.eqNullSafe(True) for criterion in match_criteria), "own_id"
    )
    best_matches = (
        tables.withColumn("table", fold(path_part(1)))
        .join(local_relations, ["datasource", "table"])
        .filter(
            (col("own_id") != col("unique_id")) & ~qualifier_mismatch.eqNullSafe(True)
        )
        .join(parents, [*NODE_KEY, "own_id"], "left")
        .groupBy(*NODE_KEY, "segment")
        .agg(min_by("own_id", sort_key).alias("own_id"))
    )
    target_datasource = when(isnotnull("own_id"), col("datasource")).otherwise(
        col("target_datasource")
    )
    resolved = resolve_paths(tables, outlines).join(
        best_matches, [*NODE_KEY, "segment"], "left"
    )
    return resolved.withColumns(
        dict(zip(_TARGET_KEY, (target_datasource, coalesce("own_id", "target_id"))))
    ).drop("own_id", "path")


def _split_datasets(datasets: DataFrame) -> DataFrame:
    """Replicate each dataset with published columns once per split (``piece``), scaling ``pieces`` with traversal cost.

    ``models`` and the referenced relations (``held``) are serialized to one JSON string, which halves the shuffle size
    compared with nested rows.
    """
    num_partitions = get_shuffle_partitions(datasets.sparkSession)
    num_splits = least(
        ceil(col("starts") * size("models") / walks.PAIRS_PER_SPLIT),
        lit(num_partitions),
    )
    dataset_json = to_json(struct("models", "held"), {"ignoreNullFields": "false"})
    return (
        datasets.filter("starts > 0")
        .select(
            "datasource", dataset_json.alias("described"), num_splits.alias("pieces")
        )
        .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
        .repartition(num_partitions, "datasource", "piece")
    )


def _trace_column_origins(
    datasource: str, described: str, pieces: int, piece: int
) -> Iterator[tuple]:
    """Run a breadth-first search from each published column in a split. Local non-node relations are sources."""
    dataset = json.loads(described)
    nodes = {node["unique_id"]: node for node in dataset["models"]}
    known_columns = {
        column_flow.get_relation(entry): set(entry["column_names"])
        for entry in dataset["held"] or ()
    }
    column_cache: dict[tuple, tuple[str | None, list[tuple]]] = {}

    @cache
    def get_resolver(node_id: str) -> column_flow.ColumnLineageResolver:
        return column_flow.ColumnLineageResolver(
            nodes[node_id]["items"] or [], nodes[node_id]["tables"] or [], known_columns
        )

    def resolve_column(
        node_datasource: str, node_id: str, name: str
    ) -> tuple[str | None, list[tuple]]:
        """Return the column's status if it is an origin, and its upstream columns with their names as written."""
        if node_datasource != datasource or node_id not in nodes:
            return "source" if node_datasource == datasource else "other_dataset", []
        if not nodes[node_id]["is_valid"]:
            return (
                "no_sql" if nodes[node_id]["is_valid"] is None else "not_understood"
            ), []
        refs = get_resolver(node_id).reads(name)
        upstream = [
            ((*relation, column_flow.fold(path[-1])), path[-1])
            for relation, path in refs
            if relation
        ]
        return (
            "constant"
            if not refs
            else "not_understood" if len(upstream) < len(refs) else None
        ), upstream

    # Sort for deterministic splits: a recomputed split may receive the models in a different order.
    start_columns = sorted(
        (node_id, column_name)
        for node_id, node in nodes.items()
        for column_name in node["published"] or ()
    )
    for node_id, column_name in start_columns[
        len(start_columns)
        * piece
        // pieces : len(start_columns)
        * (piece + 1)
        // pieces
    ]:
        frontier = {(datasource, node_id, column_flow.fold(column_name)): column_name}
        distance = 0
        visited = set(frontier)
        while frontier:
            neighbors = []
            for column, raw_name in frontier.items():
                status, upstream = column_cache.get(column) or column_cache.setdefault(
                    column, resolve_column(*column)
                )
                neighbors += upstream
                if status:
                    yield node_id, column_name, status, *column[:2], raw_name, distance
            frontier = {
                column: raw_name
                for column, raw_name in sorted(neighbors, reverse=True)
                if column not in visited
            }
            visited.update(frontier)
            distance += 1
