"""Dataset quality checks: documentation coverage, test coverage, consistency and freshness."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    create_map,
    datediff,
    explode,
    expr,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    regexp_extract,
    size,
    try_divide,
    try_element_at,
    when,
)

from metamart.functions.collections import keys
from metamart.functions.text import fold, non_blank
from metamart.functions.variant import Field, Record
from metamart.operators.columns import (
    COLUMN_KEY,
    DECLARED_COLUMN,
    column_list_field,
    build_column_map,
    join_column_maps,
)
from metamart.operators.datasets import parse_schema_entries
from metamart.operators.flatten import (
    join_documents,
    materialize_sections,
    explode_materialized_section,
    extract_section_array,
)
from metamart.operators.lineage import SOURCE, extract_distinct_edges
from metamart.operators.nodes import (
    IS_MODEL,
    IS_PUBLISHED_MODEL,
    NODE,
    NODE_KEY,
    is_model,
)
from metamart.operators.semantics import (
    MEMBER_LISTS_BY_ROLE,
    SEMANTIC_MODEL,
    to_column_roles,
    explode_members,
    table_id,
)

# Maximum build age in days for each update schedule.
MAX_AGE_DAYS = {"daily": 1, "weekly": 7, "monthly": 31, "yearly": 366}
# Matches an ISO 8601 UTC timestamp and captures its date.
_UTC_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d)T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?Z\z"
)


def documentation_coverage(manifests: DataFrame) -> DataFrame:
    """Count the models and model columns in each manifest that have a description or a title."""
    node = NODE.only(
        "resource_type",
        "description",
        columns=column_list_field(DECLARED_COLUMN.only("title", "description")),
    )

    def count_non_blank(array_column: str) -> Column:
        return size(F.filter(array_column, lambda text: non_blank(text).isNotNull()))

    counts = {
        "model_count": size("models"),
        "described_models": count_non_blank("models.description"),
        "column_count": size("columns"),
        "described_columns": count_non_blank("columns.description"),
        "titled_columns": count_non_blank("columns.title"),
    }
    return (
        manifests.withColumn(
            "models", F.filter(extract_section_array("nodes", node), is_model)
        )
        .withColumn("columns", flatten("models.columns"))
        .select(
            "datasource",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumn("column_coverage", try_divide("described_columns", "column_count"))
    )


def model_test_coverage(manifests: DataFrame) -> DataFrame:
    """Count the directly tested models and the untested published tables in each manifest."""
    sections = materialize_sections(
        manifests, nodes=NODE.only("resource_type", "is_published")
    )
    nodes = sections.select("datasource", inline_outer("nodes"))
    tests = nodes.filter("resource_type = 'test'").withColumnRenamed(
        "unique_id", "child_id"
    )
    tested_nodes = (
        extract_distinct_edges(sections)
        .join(tests, ["datasource", "child_id"], "left_semi")
        .select(
            "datasource", col("parent_id").alias("unique_id"), lit(True).alias("tested")
        )
        .distinct()
    )
    untested_id = when(
        expr(f"{IS_PUBLISHED_MODEL} and tested is null"), col("unique_id")
    )
    return (
        nodes.join(tested_nodes, NODE_KEY, "left")
        .groupBy("datasource")
        .agg(
            count_if(col("resource_type") == "test").alias("test_count"),
            count_if(expr(IS_MODEL)).alias("model_count"),
            count_if(expr(f"{IS_MODEL} and tested")).alias("tested_models"),
            F.count(untested_id).alias("untested_published"),
            F.min(untested_id).alias("first_untested"),
        )
    )


def column_reconciliation(manifests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Reconcile declared and observed columns for datasets that have both a manifest and a catalog."""
    pairs = join_documents(
        manifests.select(
            "datasource",
            build_column_map(Record(type=Field("data_type"))).alias("left"),
        ),
        catalogs.select(
            "datasource", build_column_map(Record(type=Field("type"))).alias("right")
        ),
    )
    name_window = Window.partitionBy(*NODE_KEY, fold("column_name"))
    is_declared = isnotnull("left")
    is_physical = isnotnull("right")
    status = (
        when(
            non_blank(fold("left.type")) != non_blank(fold("right.type")),
            "type_differs",
        )
        .when(is_declared & is_physical, "ok")
        .when(
            F.max(is_declared).over(name_window) & F.max(is_physical).over(name_window),
            "case_differs",
        )
        .when(is_declared, "not_built")
        .otherwise("undeclared")
    )
    return join_column_maps(pairs).select(
        *COLUMN_KEY,
        col("left.type").alias("declared_type"),
        col("right.type").alias("physical_type"),
        status.alias("status"),
    )


def dangling_references(manifests: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Return the parents, tables, columns and schemas that a dataset references but does not declare."""
    sections = materialize_sections(
        manifests,
        nodes=NODE.only("resource_type", "is_published", "schema_name", "column_names"),
        sources=SOURCE.only(),
        semantic_models=SEMANTIC_MODEL.only("alias", *MEMBER_LISTS_BY_ROLE.values()),
    )
    nodes = explode_materialized_section(sections, "nodes")
    models = explode_materialized_section(sections, "semantic_models")

    def find_undeclared(references: DataFrame, declared_ids: Column | str) -> DataFrame:
        declared = sections.select("datasource", explode(declared_ids).alias("target"))
        return references.join(declared, ["datasource", "target"], "left_anti")

    edges = extract_distinct_edges(sections).toDF("datasource", "unique_id", "target")
    schema_names = descriptors.select(
        "datasource", keys(parse_schema_entries("title")).alias("schema_names")
    )
    dangling_by_kind = {
        "edge_parent": find_undeclared(
            edges, concat("nodes.unique_id", "sources.unique_id")
        ),
        "semantic_table": find_undeclared(
            models.withColumn("target", table_id()), "nodes.unique_id"
        ),
        "semantic_column": to_column_roles(explode_members(models))
        .join(nodes, NODE_KEY)
        .filter("not array_contains(column_names, column_name)")
        .withColumnRenamed("column_name", "target"),
        "model_schema": nodes.filter(IS_PUBLISHED_MODEL)
        .join(schema_names, "datasource")
        .filter("not array_contains(schema_names, schema_name)")
        .withColumnRenamed("schema_name", "target"),
    }
    reports = (
        df.select(
            "datasource",
            lit(kind).alias("kind"),
            col("unique_id").alias("owner_id"),
            "target",
        )
        for kind, df in dangling_by_kind.items()
    )
    return reduce(DataFrame.union, reports).fillna("", "target").distinct()


def dataset_freshness(datasets: DataFrame, today: date) -> DataFrame:
    """Check each row of the datasets mart against the maximum build age for its update schedule."""
    max_age_by_schedule = create_map(
        *(lit(item) for entry in MAX_AGE_DAYS.items() for item in entry)
    )
    is_overdue = col("age_days") > col("allowed_days")
    built_on = regexp_extract("dbt_generated_at", _UTC_TIMESTAMP_PATTERN, 1).try_cast(
        "date"
    )
    return (
        datasets.select("datasource", "schedule", built_on.alias("built_on"))
        .withColumn("age_days", datediff(lit(today), "built_on"))
        .withColumn(
            "allowed_days", try_element_at(max_age_by_schedule, fold("schedule"))
        )
        .withColumn(
            "status",
            when(is_overdue, "overdue").when(~is_overdue, "fresh").otherwise("unknown"),
        )
    )
