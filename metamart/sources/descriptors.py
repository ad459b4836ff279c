"""Normalisation of TOML descriptors into a fixed twelve-field record per dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    parse_json,
    to_json,
    try_element_at,
)

from metamart.functions.text import or_empty
from metamart.functions.variant import get
from metamart.schemas import parse_schema

# Schema of a record as stored in JSON files. In a descriptor DataFrame, the two nested fields are JSON strings.
RECORD_SCHEMA = parse_schema(
    "datasource title description cover tags:variant repository_url schedule license license_url source_url"
    " ducklake_url schemas:variant"
)
_TEXT_FIELDS = (
    "title",
    "description",
    "cover",
    "repository_url",
    "schedule",
    "license",
    "license_url",
    "source_url",
)
_SUBTREE_DEFAULTS = {"tags": "[]", "schemas": "{}"}
# Name of the database file in a dataset's public folder.
_DATABASE_FILE = "ducklake.duckdb"


@dataclass(frozen=True)
class DeploymentTarget:
    """The deployment target whose public URL is published, with a fallback for descriptors that do not define one."""

    name: str = "default"
    fallback_url: str = "https://default.example.org"


DEFAULT_TARGET = DeploymentTarget()


def normalise_descriptors(
    parsed_df: DataFrame, target: DeploymentTarget = DEFAULT_TARGET
) -> DataFrame:
    """Flatten ``document`` into the record columns. Missing text defaults to '', tags to '[]' and schemas to '{}'."""
    targets = get("document", "targets", "map<string,struct<public_url:string>>")
    public_url = coalesce(
        try_element_at(targets, lit(target.name))["public_url"],
        lit(target.fallback_url),
    )
    fields = {
        "datasource": col("datasource"),
        "ducklake_url": concat_ws("/", public_url, "datasource", lit(_DATABASE_FILE)),
        **{name: or_empty(get("document", f"meta.{name}")) for name in _TEXT_FIELDS},
        **{
            name: coalesce(
                to_json(get("document", f"meta.{name}", "variant")), lit(default)
            )
            for name, default in _SUBTREE_DEFAULTS.items()
        },
    }
    passthrough_cols = [
        name for name in parsed_df.columns if name not in ("datasource", "document")
    ]
    return parsed_df.select(
        *(fields[name].alias(name) for name in RECORD_SCHEMA.names), *passthrough_cols
    )


def to_stored_records(descriptors_df: DataFrame) -> DataFrame:
    """Convert descriptors to ``RECORD_SCHEMA`` so that nested fields are written as JSON rather than escaped strings."""
    return descriptors_df.withColumns(
        {name: parse_json(name) for name in _SUBTREE_DEFAULTS}
    )


def from_stored_records(records_df: DataFrame) -> DataFrame:
    """Serialise the nested fields back to JSON strings. Inverse of ``to_stored_records``."""
    return records_df.withColumns({name: to_json(name) for name in _SUBTREE_DEFAULTS})


def read_descriptor_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read already normalised descriptors, one per ``<datasource>_meta.json`` file."""
    reader = spark.read.schema(RECORD_SCHEMA).options(
        multiLine=True, mode="FAILFAST", pathGlobFilter="*_meta.json"
    )
    return from_stored_records(reader.json(folder))
