"""Loading and validation of the registry, which lists the datasets to read."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from metamart.schemas import parse_schema

try:
    import yaml
except ImportError:
    yaml = None


class InvalidRegistryError(ValueError):
    """Raised when the registry is unreadable or lists no datasets, since continuing would empty the catalog."""


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry as a single ``datasource`` column, which may contain duplicates.

    ``path`` is a Parquet table with that column or a manually maintained YAML file. The YAML must hold a list of entries
    with a ``name``, either at the root or as the only top-level list. Any other YAML raises ``InvalidRegistryError``.
    """
    if path.endswith((".yml", ".yaml")):
        row = spark.read.text(path, wholetext=True).first()
        return spark.createDataFrame(
            pa.table(
                {"datasource": _parse_registry_names(row.value if row else "", path)}
            )
        )
    return spark.read.schema(parse_schema("datasource")).parquet(path)


def require_non_empty_registry(registry: DataFrame) -> DataFrame:
    """Return the registry unchanged, or raise ``InvalidRegistryError`` if it lists no datasets."""
    if registry.dropna(subset="datasource").isEmpty():
        raise InvalidRegistryError("the registry names no dataset")
    return registry


def filter_to_registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Filter to registered datasources. The registry grows with the data, so the join strategy is left to Spark."""
    return df.join(registry, "datasource", "left_semi")


def _parse_registry_names(text: str, path: str) -> list[str]:
    if yaml is None:
        raise InvalidRegistryError(f"reading {path} needs PyYAML")
    try:
        # BaseLoader keeps every scalar as a string, so dataset names such as "no" or "2020" are not coerced.
        document = yaml.load(text, yaml.BaseLoader)
    except yaml.YAMLError as error:
        raise InvalidRegistryError(f"{path} is not valid YAML: {error}") from error
    top_level_values = document.values() if isinstance(document, dict) else [document]
    lists = [value for value in top_level_values if isinstance(value, list)]
    if len(lists) != 1 or not lists[0]:
        raise InvalidRegistryError(
            f"{path} must hold exactly one list of datasets, and that must not be empty"
        )
    names = [
        entry.get("name") if isinstance(entry, dict) else None for entry in lists[0]
    ]
    if not all(name and isinstance(name, str) for name in names):
        raise InvalidRegistryError(f"{path} has an entry without a name")
    return names
