"""Marts with one row per dataset or per schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, try_parse_json

from metamart.functions.variant import get
from metamart.operators.flatten import join_documents
from metamart.schemas import MART_SCHEMAS


def parse_schema_entries(*fields: str) -> Column:
    """Parse a descriptor's ``schemas`` into a map from literal schema name to a struct of the given string fields."""
    fields_ddl = ",".join(f"{name}:string" for name in fields)
    return get(try_parse_json("schemas"), as_type=f"map<string,struct<{fields_ddl}>>")


def datasets(descriptors: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return one row per descriptor, with the dataset's latest build metadata if it has a manifest."""
    build_metadata = manifests.select(
        "datasource",
        get("document", "metadata.dbt_version").alias("dbt_version"),
        get("document", "metadata.generated_at").alias("dbt_generated_at"),
        get("document", "metadata.invocation_id").alias("dbt_invocation_id"),
    )
    return (
        join_documents(descriptors, build_metadata, "left")
        .withColumnsRenamed({"tags": "tags_json", "schemas": "schemas_json"})
        .withColumn("readme", lit(None).cast("string"))
        .select(*MART_SCHEMAS["mart_datasets"].names)
    )


def schemas(descriptors: DataFrame) -> DataFrame:
    """Return one row per schema declared in a descriptor. Schemas referenced only by nodes are excluded."""
    entries = descriptors.select(
        "datasource",
        explode(parse_schema_entries("title")).alias("schema_name", "entry"),
    )
    return entries.select("datasource", "schema_name", "entry.title")
