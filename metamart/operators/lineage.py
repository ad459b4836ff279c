"""Table lineage: a dataset's raw sources and direct dependencies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode

from metamart.functions.variant import Field, Record, raw_json_field
from metamart.operators.flatten import extract_parent_map, explode_section

SOURCE = Record(
    source_name=Field("source_name"),
    name=Field("name"),
    schema_name=Field("schema"),
    database=Field("database"),
    description=Field("description"),
    identifier=Field("identifier"),
    loader=Field("loader"),
    meta_json=raw_json_field("meta"),
    tags_json=raw_json_field("tags"),
)


def sources(manifests: DataFrame) -> DataFrame:
    """Return one row per raw source. Tags come from the top-level ``tags``, whereas nodes use ``meta.tags``."""
    return explode_section(manifests, "sources", SOURCE)


def extract_lineage_edges(manifests: DataFrame) -> DataFrame:
    """Return one row per child-parent edge as listed, including duplicate, null and unknown parents."""
    children = manifests.select(
        "datasource", explode(extract_parent_map()).alias("child_unique_id", "parents")
    )
    return children.select(
        "datasource", "child_unique_id", explode("parents").alias("parent_unique_id")
    )


def extract_distinct_edges(manifest_sections: DataFrame) -> DataFrame:
    """Return distinct ``(datasource, child_id, parent_id)`` edges from the ``parents`` map, dropping null parents."""
    children = manifest_sections.select(
        "datasource", explode("parents").alias("child_id", "listed")
    )
    edges = children.select(
        "datasource", "child_id", explode(array_distinct("listed")).alias("parent_id")
    )
    return edges.filter("parent_id is not null")
