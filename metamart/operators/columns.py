"""Extract and join the columns declared in manifests and the physical columns observed in catalogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    isnull,
    lit,
    regexp_extract,
    struct,
    transform,
    when,
)

from metamart.distributed.ordering import with_group_row_number
from metamart.functions.collections import zip_maps
from metamart.functions.text import or_empty
from metamart.functions.variant import Field, Record, exact_text, get, raw_json_field
from metamart.operators.flatten import join_documents, explode_section
from metamart.operators.nodes import NODE
from metamart.schemas import MART_SCHEMAS
from metamart.storage.scratch import materialize

COLUMN_KEY = ["datasource", "unique_id", "column_name"]


def parse_index(text: Column) -> Column:
    """Parse digits with an optional leading minus as a 32-bit integer. Return null for other input or on overflow."""
    return regexp_extract(text, r"\A-?[0-9]+\z", 0).try_cast("int")


DECLARED_COLUMN = Record(
    title=Field("meta.title", finish=or_empty),
    description=Field("description"),
    data_type=Field("data_type"),
    meta_json=raw_json_field("meta"),
    constraints_json=raw_json_field("constraints"),
)
PHYSICAL_COLUMN = Record(
    catalog_type=Field("type"),
    catalog_index=Field(
        "index", "variant", lambda index: parse_index(exact_text(index))
    ),
    index_text=Field("index", "variant", exact_text),
)


def column_list_field(record: Record) -> Field:
    """Return a field that reads a node's columns as an array of structs of ``column_name`` and the record's fields."""
    return Field(
        "columns",
        record.map_type,
        lambda column_map: record.structs(column_map, "column_name"),
    )


def column_text_field() -> Field:
    """Return a field that concatenates the names, titles and descriptions of a node's columns."""
    record = DECLARED_COLUMN.only("title", "description")

    def concat_column_text(column_map: Column) -> Column:
        column_structs = record.structs(column_map, "name")
        texts = transform(
            column_structs,
            lambda x: concat_ws(" ", x["name"], x["title"], x["description"]),
        )
        return array_join(texts, " ")

    return Field("columns", record.map_type, concat_column_text)


def build_column_map(record: Record, *of_node: str) -> Column:
    """Map each node id in ``document`` to its ``of_node`` fields and ``columns``, a map of records by column name."""
    node_record = NODE.only(
        *of_node, columns=Field("columns", record.map_type, record.by_key)
    )
    return node_record.by_key(get("document", "nodes", node_record.map_type))


def join_column_maps(map_pairs: DataFrame, *of_node: str) -> DataFrame:
    """Full outer join the ``left`` and ``right`` column maps within each row, which avoids a shuffle.

    Both maps come from ``build_column_map``. Return one row per column in either map, with its records as ``left``
    and ``right`` (null if unmatched) and the ``of_node`` fields of the left node.
    """
    passthrough_cols = [
        *(name for name in map_pairs.columns if name not in ("left", "right")),
        "unique_id",
    ]
    column_pairs = zip_maps("nodes.left.columns", "nodes.right.columns")
    return (
        map_pairs.select(
            "*", explode(zip_maps("left", "right")).alias("unique_id", "nodes")
        )
        .select(*passthrough_cols, *(f"nodes.left.{name}" for name in of_node), "nodes")
        .select(
            *passthrough_cols,
            *of_node,
            explode(column_pairs).alias("column_name", "pair"),
        )
        .select(*passthrough_cols, *of_node, "column_name", "pair.*")
    )


def extract_observed_columns(catalogs: DataFrame, *field_names: str) -> DataFrame:
    """Return one row per node column in the physical catalogs, with the requested ``PHYSICAL_COLUMN`` fields."""
    record = PHYSICAL_COLUMN.only(*field_names)
    nodes = explode_section(
        catalogs, "nodes", Record(columns=Field("columns", record.map_type))
    )
    passthrough_cols = [name for name in nodes.columns if name != "columns"]
    entries = nodes.select(
        *passthrough_cols, explode("columns").alias("column_name", "entry")
    )
    return entries.select(
        *passthrough_cols, "column_name", *record.columns(col("entry"))
    )


def physical_columns(catalogs: DataFrame) -> DataFrame:
    """Return one row per observed column of a node, with its type and ordinal position."""
    return extract_observed_columns(
        catalogs, "catalog_type", "catalog_index"
    ).withColumnRenamed("column_name", "col_name")


def match_declared_columns(
    manifests: DataFrame,
    catalogs: DataFrame,
    declared_fields: Sequence[str],
    observed_fields: Sequence[str] = ("catalog_type",),
    of_node: Sequence[str] = (),
) -> DataFrame:
    """Left join declared to physical columns by exact name, with the requested declared, observed and node fields."""
    left = manifests.select(
        "datasource",
        build_column_map(DECLARED_COLUMN.only(*declared_fields), *of_node).alias(
            "left"
        ),
    )
    right = catalogs.select(
        "datasource",
        build_column_map(PHYSICAL_COLUMN.only(*observed_fields)).alias("right"),
    )
    matches = join_column_maps(join_documents(left, right, "left"), *of_node).filter(
        "left is not null"
    )
    return matches.select(*COLUMN_KEY, *of_node, "left.*", "right.*")


def resolve_data_type() -> Column:
    """Return a matched column's observed type, falling back to its declared type and then to ''."""
    return coalesce("catalog_type", "data_type", lit(""))


def build_indexed_columns(
    manifests: DataFrame,
    catalogs: DataFrame,
    declared_fields: Sequence[str] = (),
    of_node: Sequence[str] = (),
) -> DataFrame:
    """Return the ``match_declared_columns`` rows with a resolved ``data_type`` and a ``column_index``.

    A column without an observed index falls back to its row number, ordered by name and then datasource, among all
    columns of that node id across *all* datasets. A shared package can put the same id in a large share of datasets.
    """
    matched = match_declared_columns(
        manifests,
        catalogs,
        ["data_type", *declared_fields],
        ["catalog_type", "catalog_index"],
        of_node,
    )
    typed = materialize(
        matched.withColumn("data_type", resolve_data_type()).drop("catalog_type")
    )
    # Sort only the node ids that need a fallback index. Their already indexed columns contribute only their keys.
    is_index_missing = isnull("catalog_index")
    keyed = typed.select(*COLUMN_KEY, when(is_index_missing, struct("*")).alias("row"))
    rows_to_rank = keyed.join(
        typed.filter(is_index_missing).select("unique_id").distinct(),
        "unique_id",
        "left_semi",
    )
    ranked = with_group_row_number(
        rows_to_rank, "unique_id", ["column_name", "datasource"], "place"
    ).filter("row is not null")
    fallback_rows = ranked.select(
        inline(array(col("row").withField("catalog_index", col("place").cast("int"))))
    )
    indexed = typed.filter("catalog_index is not null").unionByName(fallback_rows)
    return indexed.withColumnRenamed("catalog_index", "column_index")


def columns(manifests: DataFrame, catalogs: DataFrame, *of_node: str) -> DataFrame:
    """Build the columns mart: one row per declared column of any node, with the ``of_node`` fields appended.

    Neither document specifies nullability, so ``nullable`` is always true.
    """
    declared_fields = ["title", "description", "meta_json", "constraints_json"]
    return (
        build_indexed_columns(manifests, catalogs, declared_fields, ["name", *of_node])
        .withColumns({"table_name": col("name"), "nullable": lit(True)})
        .select(*MART_SCHEMAS["mart_columns"].names, *of_node)
    )
