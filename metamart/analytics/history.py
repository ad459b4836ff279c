"""Change history derived from the upload log, which a full rebuild does not preserve.

Uploads are skewed: one datasource can account for a third of them. Bodies are therefore parsed before any shuffle,
consecutive uploads are found on narrow rows in hourly buckets, and the pairs are compared across partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    any_value,
    array_except,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    first,
    flatten,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    map_filter,
    months_between,
    sequence,
    size,
    struct,
    when,
)

from metamart.distributed.joins import lookup_join
from metamart.distributed.ordering import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)
from metamart.functions.collections import keys, unpivot_values, zip_maps
from metamart.functions.time import SECOND, elapsed_micros, utc_month
from metamart.functions.variant import KEYS_ONLY_SCHEMA, get
from metamart.operators.columns import (
    PHYSICAL_COLUMN,
    build_column_map,
    join_column_maps,
)
from metamart.operators.flatten import extract_section_array
from metamart.operators.nodes import NODE, NODE_KEY, is_model, is_published_model
from metamart.sources.documents import (
    CATALOG,
    MANIFEST,
    parse_bodies,
    parse_readable_files,
)
from metamart.sources.registry import filter_to_registered
from metamart.sources.uploads import (
    UPLOAD_ORDER,
    get_latest_uploads,
    upload_hour,
    upload_sort_key,
)
from metamart.storage.scratch import materialize

# A model gets a new version when one of these changes.
VERSIONED_FIELDS = ("title", "description", "materialized", "is_published")


def model_history(manifest_uploads: DataFrame, registry: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per model version, valid from the upload that added it until it is closed.

    A deletion closes the current version of all of a dataset's models. Empty and unreadable uploads are ignored.
    """
    node_record = NODE.only("resource_type", *VERSIONED_FIELDS)
    models = map_filter(
        node_record.by_key(get("document", "nodes", node_record.map_type)),
        lambda _, node: is_model(node),
    )
    effective_uploads = parse_bodies(manifest_uploads, MANIFEST).filter(
        "state in ('ok', 'deleted')"
    )
    changes = materialize(
        _with_previous_upload(effective_uploads, models, registry)
        .select(
            "datasource",
            *UPLOAD_ORDER,
            explode(zip_maps("left", "right")).alias("unique_id", "pair"),
        )
        .filter("pair.left is distinct from pair.right")
        .select(*NODE_KEY, *UPLOAD_ORDER, col("pair.right").alias("new"))
    )
    versions = with_running_aggregates(
        changes,
        NODE_KEY,
        upload_hour(),
        UPLOAD_ORDER,
        earlier_versions=count_before(isnotnull("new")),
        valid_to=min_after(col("uploaded_at")),
    )
    return versions.filter("new is not null").select(
        *NODE_KEY,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *(f"new.{name}" for name in VERSIONED_FIELDS),
        col("uploaded_at").alias("valid_from"),
        "valid_to",
    )


def physical_schema_changes(
    catalog_uploads: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the columns added, dropped or retyped between consecutive readable catalog uploads."""
    column_types = coalesce(
        build_column_map(PHYSICAL_COLUMN.only("catalog_type")), create_map()
    )
    pairs = _with_previous_upload(
        parse_readable_files(catalog_uploads, CATALOG), column_types, registry
    ).filter("left is not null")
    changes = join_column_maps(pairs).filter("left is distinct from right")
    return changes.select(
        "upload_id",
        "unique_id",
        "column_name",
        "datasource",
        "uploaded_at",
        when(isnull("left"), "added")
        .when(isnull("right"), "dropped")
        .otherwise("retyped")
        .alias("change"),
        col("left.catalog_type").alias("old_type"),
        col("right.catalog_type").alias("new_type"),
    )


def catalog_manifest_alignment(
    manifest_uploads: DataFrame, catalog_uploads: DataFrame, registry: DataFrame
) -> DataFrame:
    """As-of join each readable catalog upload to the manifest current at that time, if that manifest is readable."""

    def to_events(uploads: DataFrame, is_catalog: bool) -> DataFrame:
        return uploads.select(
            "datasource", *UPLOAD_ORDER, lit(is_catalog).alias("is_catalog")
        )

    def extract_run_metadata(uploads: DataFrame, artifact: str) -> DataFrame:
        run_metadata = struct(
            "uploaded_at",
            get("document", "metadata.invocation_id").alias("invocation_id"),
            keys(get("document", "nodes", KEYS_ONLY_SCHEMA)).alias("node_ids"),
        )
        per_upload = parse_readable_files(uploads, artifact).groupBy(
            col("upload_id").alias(f"{artifact}_upload_id")
        )
        return per_upload.agg(any_value(run_metadata).alias(artifact))

    timeline = to_events(manifest_uploads, False).union(
        to_events(catalog_uploads, True)
    )
    with_latest_manifest = with_running_aggregates(
        timeline.distinct(),
        ["datasource"],
        upload_hour(),
        ["uploaded_at", "is_catalog"],
        only_keys=registry,
        stored=max_before(when(~col("is_catalog"), upload_sort_key())),
    )
    catalogs = (
        with_latest_manifest.filter("is_catalog")
        .select("datasource", "upload_id", "stored.upload_id")
        .toDF("datasource", "catalog_upload_id", "manifest_upload_id")
        .join(extract_run_metadata(catalog_uploads, CATALOG), "catalog_upload_id")
    )
    return lookup_join(
        catalogs,
        extract_run_metadata(manifest_uploads, MANIFEST),
        "manifest_upload_id",
        "left",
    ).select(
        "catalog_upload_id",
        "datasource",
        when(isnotnull("manifest"), col("manifest_upload_id")).alias(
            "manifest_upload_id"
        ),
        floor(
            elapsed_micros("manifest.uploaded_at", "catalog.uploaded_at") / SECOND
        ).alias("lag_seconds"),
        (col("manifest.invocation_id") == col("catalog.invocation_id")).alias(
            "same_run"
        ),
        array_size(array_except("catalog.node_ids", "manifest.node_ids"))
        .cast("long")
        .alias("unknown_nodes"),
    )


def monthly_catalog_growth(
    manifest_uploads: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the size of the catalog at the end of each month in which a manifest was uploaded."""
    uploads_with_month = manifest_uploads.withColumn(
        "month_start", utc_month("uploaded_at")
    )
    months = uploads_with_month.select("month_start").distinct()
    monthly_snapshots = parse_bodies(
        filter_to_registered(
            get_latest_uploads(uploads_with_month, "month_start"), registry
        ),
        MANIFEST,
    )
    models = F.filter(
        extract_section_array(
            "nodes", NODE.only("resource_type", "is_published", "column_names")
        ),
        is_model,
    )
    metrics = {
        "dataset_count": isnotnull("document").cast("int"),
        "model_count": size("models"),
        "published_count": size(F.filter("models", is_published_model)),
        "column_count": size(flatten("models.column_names")),
    }
    # Each datasource has at most one row per month here, so upload volume cannot skew this window.
    next_upload_month = lead("month_start").over(
        Window.partitionBy("datasource").orderBy("month_start")
    )
    last_valid_month = coalesce(
        add_months("replaced_in", -1), months.agg(F.max("month_start")).scalar()
    )
    totals = (
        monthly_snapshots.withColumn("models", models)
        .select(
            "datasource",
            "month_start",
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .withColumn("replaced_in", next_upload_month)
        .withColumn(
            "final_age", months_between(last_valid_month, "month_start").cast("int")
        )
        .withColumn("age", explode(sequence(lit(0), "final_age")))
        .groupBy(add_months("month_start", "age").alias("month_start"))
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return months.join(totals, "month_start", "left").fillna(0)


def _with_previous_upload(
    uploads: DataFrame, content: Column, registry: DataFrame
) -> DataFrame:
    """Return one row per registered upload, with its ``content`` as ``right`` and the previous upload's as ``left``."""
    upload_key = ["datasource", *UPLOAD_ORDER]
    upload_contents = materialize(uploads.select(*upload_key, content.alias("content")))
    successors = with_running_aggregates(
        upload_contents.select(*upload_key).distinct(),
        ["datasource"],
        upload_hour(),
        UPLOAD_ORDER,
        only_keys=registry,
        successor=min_after(upload_sort_key()),
    )
    pair_keys = unpivot_values(right=upload_sort_key(), left="successor").alias(
        "side", "at"
    )
    content_by_side = {
        side: when(col("side") == side, col("content")) for side in ("left", "right")
    }
    return (
        upload_contents.dropDuplicates(["upload_id"])
        .join(successors.select("upload_id", "successor"), "upload_id")
        .select("datasource", "content", pair_keys)
        .filter("at is not null")
        .groupBy("datasource", "at.uploaded_at", "at.upload_id")
        .agg(
            *(
                first(side_content, ignorenulls=True).alias(side)
                for side, side_content in content_by_side.items()
            )
        )
    )
