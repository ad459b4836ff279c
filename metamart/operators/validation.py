"""Input validation: missing documents, unparseable values and collections of the wrong type."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    map_entries,
    struct,
    transform,
    when,
    zeroifnull,
)

from metamart.functions.collections import unpivot_values, array_or_empty
from metamart.functions.text import fold
from metamart.functions.variant import Field, Record, exact_text, get, kind
from metamart.operators.columns import parse_index, extract_observed_columns
from metamart.operators.flatten import extract_section_array
from metamart.operators.nodes import (
    FALSE_VALUES,
    IS_PUBLISHED_MODEL,
    TRUE_VALUES,
    extract_nodes,
)
from metamart.operators.semantics import MEMBER_LISTS_BY_ROLE
from metamart.sources.documents import CATALOG, MANIFEST, parse_readable_files
from metamart.sources.uploads import UploadLog
from metamart.storage.scratch import materialize


def get_upload_states(log: UploadLog, artifact: str) -> DataFrame:
    """Return each registered datasource's latest upload ``state`` and, if not 'ok', its last valid upload time.

    Upload history is parsed only for the few datasources whose latest upload is not 'ok'.
    """
    latest = materialize(log.documents().parsed(artifact).select("datasource", "state"))
    history = log.uploads(artifact).join(
        latest.filter("state != 'ok'"), "datasource", "left_semi"
    )
    last_ok = (
        parse_readable_files(history, artifact)
        .groupBy("datasource")
        .agg(F.max("uploaded_at").alias("last_ok_at"))
    )
    return latest.join(last_ok, "datasource", "left")


def missing_artifacts(
    registry: DataFrame, states: Mapping[str, DataFrame], absent: str = "absent"
) -> DataFrame:
    """Return ``(datasource, artifact, reason)`` for each missing or unusable document of a registered dataset.

    ``states`` maps each artifact to the ``state`` of each datasource's file; extra columns are passed through. The
    reason is that state, or ``absent`` if there is no file.
    """
    datasources = registry.select("datasource").distinct()
    reports = (
        datasources.join(file_states, "datasource", "left")
        .filter("state is distinct from 'ok'")
        .select(
            "datasource",
            lit(artifact).alias("artifact"),
            coalesce("state", lit(absent)).alias("reason"),
            *(
                name
                for name in file_states.columns
                if name not in ("datasource", "state")
            ),
        )
        for artifact, file_states in states.items()
    )
    return reduce(DataFrame.union, reports)


def registry_audit(registry: DataFrame, labelled_uploads: DataFrame) -> DataFrame:
    """Reconcile the registry with the uploads, flagging names as 'listed_twice', 'never_uploaded' or 'unregistered'.

    A build silently ignores an unregistered folder. If its name differs from a registered one only by case, which is
    usually a typo, ``registered_as`` holds the registered name.
    """
    registry_counts = registry.groupBy("datasource").agg(count("*").alias("listings"))
    upload_stats = labelled_uploads.groupBy("datasource").agg(
        count_distinct("artifact", "upload_id").alias("upload_count"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )
    canonical_names = registry.groupBy(fold("datasource").alias("folded")).agg(
        F.min("datasource").alias("spelling")
    )
    problems = array(
        when(col("listings") > 1, "listed_twice"),
        when(isnull("upload_count"), "never_uploaded"),
        when(isnull("listings"), "unregistered"),
    )
    return (
        registry_counts.join(upload_stats, "datasource", "full")
        .withColumn("problem", explode(array_compact(problems)))
        .join(canonical_names, fold("datasource") == col("folded"), "left")
        .select(
            "datasource",
            "problem",
            when(isnull("listings"), col("spelling")).alias("registered_as"),
            zeroifnull("upload_count").alias("upload_count"),
            "last_uploaded_at",
        )
    )


def strict_value_violations(manifests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return the invalid values that a lenient build ignores and a strict build fails on.

    These are non-boolean published flags, non-array tags on published models, and non-integer column
    indexes.
    """
    nodes = extract_nodes(
        manifests,
        "resource_type",
        "is_published",
        flag=Field("meta.published", "variant", exact_text),
        tags=Field("meta.tags", "variant"),
    )
    invalid_flag = when(~fold("flag").isin(*TRUE_VALUES, *FALSE_VALUES), col("flag"))
    invalid_tags = when(
        expr(IS_PUBLISHED_MODEL) & (kind("tags") != "array"), exact_text(col("tags"))
    )
    checks = unpivot_values(published=invalid_flag, tags=invalid_tags).alias(
        "field", "bad_value"
    )
    node_checks = nodes.select(
        "datasource", "unique_id", lit("").alias("column_name"), checks
    )
    column_checks = (
        extract_observed_columns(catalogs, "index_text")
        .filter(parse_index(col("index_text")).isNull())
        .withColumn("field", lit("index"))
        .withColumnRenamed("index_text", "bad_value")
    )
    violations = node_checks.unionByName(column_checks).filter("bad_value is not null")
    return violations.select(
        "datasource", "unique_id", "field", "column_name", "bad_value"
    )


def find_skipped_collections(manifests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Find sections and lists that are present but have the wrong JSON type, and so are silently treated as empty."""
    common_checks = [
        _check_section_type("nodes"),
        _check_nested_types("nodes", ["columns"], "object"),
    ]
    parent_entries = array_or_empty(
        map_entries(get("document", "parent_map", "map<string,variant>"))
    )
    manifest_checks = [
        *map(_check_section_type, ("sources", "parent_map", "semantic_models")),
        transform(
            parent_entries,
            lambda entry: _shape(
                "parents", entry["key"], kind(entry["value"]), "array"
            ),
        ),
        _check_nested_types(
            "semantic_models", list(MEMBER_LISTS_BY_ROLE.values()), "array"
        ),
    ]

    def find_type_mismatches(
        documents: DataFrame, artifact: str, checks: list[Column]
    ) -> DataFrame:
        check_results = documents.select(
            "datasource", lit(artifact).alias("artifact"), inline(concat(*checks))
        )
        return check_results.filter("found != proper").drop("proper")

    return find_type_mismatches(
        manifests, MANIFEST, common_checks + manifest_checks
    ).union(find_type_mismatches(catalogs, CATALOG, common_checks))


def _shape(
    collection: str, owner_id: Column, actual_type: Column, expected_type: str
) -> Column:
    fields = {
        "collection": lit(collection),
        "owner_id": owner_id,
        "found": actual_type,
        "proper": lit(expected_type),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _check_section_type(section: str) -> Column:
    return array(_shape(section, lit(""), kind("document", section), "object"))


def _check_nested_types(
    section: str, collections: Sequence[str], expected_type: str
) -> Column:
    entries = extract_section_array(
        section, Record(**{name: Field(name, "variant", kind) for name in collections})
    )

    def build_type_checks(entry: Column) -> Column:
        return array(
            *(
                _shape(name, entry["unique_id"], entry[name], expected_type)
                for name in collections
            )
        )

    return flatten(transform(entries, build_type_checks))
