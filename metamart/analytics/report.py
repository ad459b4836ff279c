"""A per-dataset report built only from the stored marts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    map_from_entries,
    nullif,
    sort_array,
    struct,
)

from metamart.distributed import walks
from metamart.functions.collections import array_or_empty
from metamart.operators.nodes import IS_PUBLISHED_MODEL, NODE_KEY
from metamart.storage.marts import MartStore

REPORTED_MARTS = (
    "mart_datasets",
    "mart_nodes",
    "mart_columns",
    "mart_sources",
    "mart_lineage_edges",
    "mart_search_entries",
)


def dataset_report(marts: MartStore) -> DataFrame:
    """Return license, search and lineage metrics per dataset. Fails if a mart is missing or its build is incomplete."""
    marts.require_finished(REPORTED_MARTS)
    datasets, nodes, columns, sources, edges, search_entries = map(
        marts.read, REPORTED_MARTS
    )
    tables = nodes.filter(IS_PUBLISHED_MODEL)
    license_ = nullif("license", lit(""))
    published_ancestors = _published_ancestor_ids(edges, tables).withColumn(
        "feeds", lit(True)
    )
    metrics = [
        datasets.select("datasource", "title"),
        tables.groupBy("datasource").agg(
            count("*").alias("published_tables"),
            count_if(license_.isNull()).alias("unlicensed_tables"),
            sort_array(collect_set(license_)).alias("licenses"),
        ),
        columns.join(tables, NODE_KEY, "left_semi")
        .groupBy("datasource")
        .agg(count("*").alias("published_columns")),
        search_entries.groupBy("datasource").agg(
            count("*").alias("search_entries"),
            count_if(isnull("href")).alias("entries_without_href"),
        ),
        sources.join(published_ancestors, NODE_KEY, "left")
        .groupBy("datasource")
        .agg(count("*").alias("source_count"), count("feeds").alias("feeding_sources")),
    ]
    datasources = reduce(
        DataFrame.union,
        (mart.select("datasource") for mart in (datasets, nodes, sources)),
    ).distinct()
    report = reduce(
        lambda acc, df: acc.join(df, "datasource", "left"), metrics, datasources
    )
    return report.fillna(0).withColumn("licenses", array_or_empty("licenses"))


def _published_ancestor_ids(edges: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the ids upstream of any published table. Edges collect into one row per dataset, bounded by its manifest."""
    graphs = (
        edges.repartition("datasource")
        .groupBy("datasource", "child_unique_id")
        .agg(collect_set("parent_unique_id").alias("ids"))
        .groupBy("datasource")
        .agg(
            map_from_entries(collect_list(struct("child_unique_id", "ids"))).alias(
                "parents"
            )
        )
    )
    start_ids = tables.groupBy("datasource").agg(
        collect_list("unique_id").alias("starts")
    )
    return walks.find_ancestors_of_any(graphs.join(start_ids, "datasource"))
