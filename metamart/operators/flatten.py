"""Flatten documents into one row per section entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline

from metamart.functions.variant import Record, get
from metamart.storage.scratch import materialize


def explode_section(documents: DataFrame, section: str, record: Record) -> DataFrame:
    """Return one row per section entry: the other input columns, the key as ``unique_id``, and the record's fields."""
    passthrough_cols = [name for name in documents.columns if name != "document"]
    entries = documents.select(
        *passthrough_cols,
        explode(get("document", section, record.map_type)).alias("unique_id", "entry")
    )
    return entries.select(*passthrough_cols, "unique_id", *record.columns(col("entry")))


def extract_section_array(section: str, record: Record) -> Column:
    """Return a section of ``document`` as an array of structs, for processing without exploding it."""
    return record.structs(get("document", section, record.map_type), "unique_id")


def extract_parent_map() -> Column:
    """Return the lineage of ``document`` as a map from child id to parent ids. Lists and their elements may be null."""
    return get("document", "parent_map", "map<string,array<string>>")


def join_documents(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join data extracted from two document types on ``datasource``.

    Documents from an upload log are already partitioned by datasource, so the join needs no shuffle. The hint also
    prevents a broadcast, which Spark would choose based on the compressed file size rather than the parsed size.
    """
    return left.join(right.hint("merge"), "datasource", how)


def materialize_sections(manifests: DataFrame, **sections: Record) -> DataFrame:
    """Materialize each manifest's datasource, ``parents`` map and requested sections as arrays.

    Parsing is the main cost of every job. Jobs that read the manifests several times use this much smaller extract
    to avoid parsing them repeatedly.
    """
    section_arrays = (
        extract_section_array(section, record).alias(section)
        for section, record in sections.items()
    )
    return materialize(
        manifests.select(
            "datasource", extract_parent_map().alias("parents"), *section_arrays
        )
    )


def explode_materialized_section(
    manifest_sections: DataFrame, section: str
) -> DataFrame:
    """Return the same rows as ``explode_section``, reading from the output of ``materialize_sections``."""
    return manifest_sections.select("datasource", inline(section))
