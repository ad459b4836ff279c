"""Dependencies between datasets. A dataset depends on another if one of its sources names it as the database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, zeroifnull

from metamart.distributed.graph import page_rank
from metamart.distributed.joins import lookup_join
from metamart.distributed.reach import reachability_totals
from metamart.operators.flatten import (
    explode_materialized_section,
    extract_section_array,
    explode_section,
)
from metamart.operators.lineage import SOURCE
from metamart.operators.nodes import NODE, is_published_model
from metamart.storage.scratch import materialize

_SOURCE_DATABASE = SOURCE.only("database")


def dataset_dependencies(
    manifests: DataFrame, descriptors: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one row per dataset and upstream (``alias``), with the upstream's database URL and the source count."""
    upstreams = registry.distinct().join(
        descriptors.select("datasource", "ducklake_url"), "datasource", "left"
    )
    source_counts = _count_sources_by_database(
        explode_section(manifests, "sources", _SOURCE_DATABASE)
    )
    dependencies = lookup_join(
        source_counts, upstreams.withColumnRenamed("datasource", "alias"), "alias"
    )
    return dependencies.select("datasource", "alias", "ducklake_url", "source_count")


def dataset_outage_impact(manifests: DataFrame, registry: DataFrame) -> DataFrame:
    """For each registered dataset, count the downstream datasets and published tables that an outage would affect."""
    published_models = F.filter(
        extract_section_array("nodes", NODE.only("resource_type", "is_published")),
        is_published_model,
    )
    summaries = materialize(
        manifests.select(
            "datasource",
            extract_section_array("sources", _SOURCE_DATABASE).alias("sources"),
            size(published_models).alias("tables"),
        )
    )
    edges = _dependency_edges(
        explode_materialized_section(summaries, "sources"), registry
    )
    direct_counts = edges.groupBy("dst").count().toDF("datasource", "direct_dependents")
    transitive_counts = reachability_totals(
        edges, summaries.selectExpr("datasource as vertex", "bigint(tables) as weight")
    ).selectExpr(
        "vertex as datasource",
        "reached_by as all_dependents",
        "int(max_distance)",
        "weight as published_tables",
    )
    return (
        registry.distinct()
        .join(direct_counts, "datasource", "left")
        .join(transitive_counts, "datasource", "left")
        .fillna(0)
    )


def dataset_importance(manifests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each registered dataset's PageRank and direct dependent count. Edges point from dependent to upstream."""
    edges = materialize(
        _dependency_edges(
            explode_section(manifests, "sources", _SOURCE_DATABASE), registry
        )
    )
    in_degrees = edges.groupBy(col("dst").alias("vertex")).count()
    return (
        page_rank(registry.distinct().toDF("vertex"), edges)
        .join(in_degrees, "vertex", "left")
        .select(
            col("vertex").alias("datasource"),
            "score",
            zeroifnull("count").alias("reader_count"),
        )
    )


def _count_sources_by_database(sources: DataFrame) -> DataFrame:
    external_sources = sources.filter("database != datasource")
    return external_sources.groupBy("datasource", col("database").alias("alias")).agg(
        count("*").alias("source_count")
    )


def _dependency_edges(sources: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` edges from each dataset to its registered upstreams."""
    edges = (
        _count_sources_by_database(sources)
        .select("datasource", "alias")
        .toDF("src", "dst")
    )
    return edges.join(registry.toDF("dst"), "dst", "left_semi")
