"""Approximate aggregates from fixed-size sketches, computed in one pass without shuffling document contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    pmod,
    size,
    substring,
    transform,
    xxhash64,
)

from metamart.functions.collections import unpivot_values
from metamart.functions.text import fold
from metamart.functions.time import utc_date
from metamart.operators.columns import COLUMN_KEY, extract_observed_columns
from metamart.operators.flatten import extract_section_array
from metamart.operators.nodes import NODE, NODE_KEY, is_model
from metamart.sources.documents import CATALOG, MANIFEST, parse_readable_files

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTS = (50, 90, 99)
# Names are hash-partitioned across many small sketches so that merging also runs in parallel. Together the sketches
# have enough counters to bound the error in a name's count at about 0.01% of all columns.
NAME_SKETCHES, COUNTERS_PER_SKETCH = 64, 256
# Minimum fraction of all columns that a name must account for to be reported.
FREQUENT_SHARE = 0.0015


def approx_distinct_columns(catalog_uploads: DataFrame) -> DataFrame:
    """Estimate the distinct tables, columns and column names in the catalogs, per month and overall ('all')."""
    metric_keys = {
        "distinct_tables": NODE_KEY,
        "distinct_columns": COLUMN_KEY,
        "distinct_names": ["column_name"],
    }
    month = substring(utc_date("uploaded_at").cast("string"), 1, len("YYYY-MM"))
    catalogs = parse_readable_files(catalog_uploads, CATALOG).select(
        month.alias("month"), "datasource", "document"
    )
    monthly = (
        extract_observed_columns(catalogs)
        .groupBy("month")
        .agg(
            *(
                hll_sketch_agg(xxhash64(*key), HLL_BITS).alias(name)
                for name, key in metric_keys.items()
            )
        )
    )
    overall = monthly.agg(lit("all"), *(hll_union_agg(name) for name in metric_keys))
    estimates = (hll_sketch_estimate(name).alias(name) for name in metric_keys)
    return monthly.union(overall).select(col("month").alias("period"), *estimates)


def approx_size_quantiles(manifest_files: DataFrame) -> DataFrame:
    """Estimate percentiles of byte size, node count and columns per model over the readable manifests."""
    manifests = parse_readable_files(
        manifest_files.withColumn("bytes", octet_length("body")), MANIFEST
    )
    metrics = unpivot_values(
        manifest_bytes=array("bytes"),
        nodes_per_manifest=array(size("nodes")),
        columns_per_model=transform(
            F.filter("nodes", is_model), lambda model: size(model["column_names"])
        ),
    )
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    return (
        manifests.withColumn(
            "nodes",
            extract_section_array("nodes", NODE.only("resource_type", "column_names")),
        )
        .select(metrics.alias("metric", "values"))
        .select("metric", explode(col("values").cast("array<long>")).alias("value"))
        .groupBy("metric")
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(PERCENTS)), quantiles).alias("estimates"),
        )
        .select(
            "metric", "value_count", explode("estimates").alias("percent", "estimate")
        )
        .select("metric", "percent", "value_count", "estimate")
    )


def approx_frequent_column_names(catalogs: DataFrame) -> DataFrame:
    """Return the case-folded names estimated to account for at least ``FREQUENT_SHARE`` of all observed columns."""
    name = fold("column_name")
    counters = lit(COUNTERS_PER_SKETCH)
    return (
        extract_observed_columns(catalogs)
        .groupBy(pmod(xxhash64(name), NAME_SKETCHES))
        .agg(
            call_function("approx_top_k", name, counters, counters).alias("leaders"),
            count("*").alias("columns"),
        )
        .agg(
            flatten(collect_list("leaders")).alias("leaders"),
            F.sum("columns").alias("total_columns"),
        )
        .select(
            inline("leaders").alias("column_name", "estimated_count"), "total_columns"
        )
        .filter(col("estimated_count") >= col("total_columns") * FREQUENT_SHARE)
    )
