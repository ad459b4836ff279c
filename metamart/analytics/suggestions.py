"""Suggest missing metadata for a dataset from labelled examples in other datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    lit,
    size,
    transform,
    try_divide,
    try_element_at,
)

from metamart.distributed.voting import suggest_labels
from metamart.functions.collections import array_or_empty, present_elements
from metamart.functions.text import fold, non_blank, tokens
from metamart.operators.columns import (
    COLUMN_KEY,
    resolve_data_type,
    column_text_field,
    match_declared_columns,
)
from metamart.operators.nodes import IS_MODEL, NODE_KEY, extract_published_models
from metamart.operators.semantics import column_semantics


def suggest_column_types(manifests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Run ``suggest_labels`` on every declared column, using the case-folded observed type as the label.

    The declared type is deliberately not a feature: suggestions target columns where it is missing or unreliable.
    """
    examples = match_declared_columns(
        manifests, catalogs, ["title", "description"]
    ).select(
        *COLUMN_KEY,
        _column_features().alias("features"),
        _singleton_array(non_blank(fold("catalog_type"))).alias("labels"),
    )
    return suggest_labels(examples, "datasource", count=1)


def suggest_semantic_roles(manifests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Run ``suggest_labels`` on every model column, using its semantic role as the label if it has exactly one."""
    known_roles = (
        column_semantics(manifests)
        .groupBy(*COLUMN_KEY)
        .agg(collect_set("semantic_role").alias("roles"))
        .filter(size("roles") == 1)
    )
    features = concat(
        _column_features(),
        _prefix_features(
            "type", _singleton_array(non_blank(fold(resolve_data_type())))
        ),
    )
    examples = (
        match_declared_columns(
            manifests,
            catalogs,
            ["title", "description", "data_type"],
            of_node=["resource_type"],
        )
        .filter(IS_MODEL)
        .join(known_roles, COLUMN_KEY, "left")
        .select(
            *COLUMN_KEY,
            features.alias("features"),
            array_or_empty("roles").alias("labels"),
        )
    )
    return suggest_labels(examples, "datasource", count=1)


def suggest_table_tags(manifests: DataFrame, top_k: int = 3) -> DataFrame:
    """Run ``suggest_labels`` on every published table, using its tags as the labels."""
    tables = extract_published_models(
        manifests, "name", "title", "description", "tags", columns=column_text_field()
    )
    features = tokens(concat_ws(" ", "name", "title", "description", "columns"))
    examples = tables.select(
        *NODE_KEY, features.alias("features"), col("tags").alias("labels")
    )
    return suggest_labels(examples, "datasource", top_k)


def held_out_score(predictions: DataFrame) -> DataFrame:
    """Return one row counting the ``labelled`` examples and the ``hits``, whose suggestions include a true label.

    With one label and one suggestion per example, ``hit_rate`` equals accuracy.
    """
    hits = count_if(arrays_overlap("labels", "suggestions"))
    labelled = count_if(size("labels") > 0)
    return predictions.agg(
        labelled.alias("labelled"),
        hits.alias("hits"),
        try_divide(hits, labelled).alias("hit_rate"),
    )


def _column_features() -> Column:
    """Build features from a column's name, title and description.

    The name's suffix, such as ``_at`` or ``_code``, is usually the most informative token, so it is a separate feature.
    """
    name_tokens = tokens("column_name")
    return concat(
        _prefix_features("name", array(fold("column_name"))),
        _prefix_features(
            "ending", _singleton_array(try_element_at(name_tokens, lit(-1)))
        ),
        _prefix_features("word", name_tokens),
        tokens(concat_ws(" ", "title", "description")),
    )


def _prefix_features(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: concat(lit(f"{prefix}:"), value))


def _singleton_array(value: Column) -> Column:
    return present_elements(array(value))
