"""Match entities by the overlap of their key column values, regardless of their names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    ltrim,
    min_by,
    struct,
)

from metamart.distributed.joins import lookup_join, tiled_join
from metamart.distributed.ordering import with_group_row_number, top_per_group
from metamart.functions.text import WHITESPACE_CHARS, fold
from metamart.operators.columns import COLUMN_KEY
from metamart.storage.scratch import materialize

# Normalised placeholders for a missing key, which also occur in unrelated columns. Zero is normalised to ''.
PLACEHOLDERS = ("", "-", "-1", "n/a", "na", "none", "null", "unknown", "不明")
MIN_SHARED_VALUES = 3
MIN_COVERAGE = 0.2

_ENTITY_COLUMNS = ["entity_name", "value_count"]
_MATCH_COLUMNS = ["matched_entity_name", "matched_value_count"]


def match_entities_by_values(
    entities: DataFrame,
    profiles: DataFrame,
    min_shared: int = MIN_SHARED_VALUES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Match each entity name to the name with a larger domain that contains the most of its key values.

    A name's *domain* is the distinct values of all its profiled key columns, trimmed, case-folded and stripped of
    leading zeros. For equal sizes, the name that sorts first counts as larger, so n synonyms give at most n - 1 rows.
    Ties in overlap go to the largest domain. ``coverage`` is the fraction of the name's values found in its match.
    """
    key_cols = entities.select(
        "datasource", "table_unique_id", "expr", "entity_name"
    ).toDF(*COLUMN_KEY, "entity_name")
    exploded = (
        key_cols.dropna()
        .distinct()
        .join(profiles, COLUMN_KEY)
        .select("entity_name", explode("key_values"))
    )
    value = ltrim(fold(btrim("col", lit(WHITESPACE_CHARS))), lit("0")).alias("value")
    values = materialize(
        exploded.select("entity_name", value)
        .filter(~col("value").isin(*PLACEHOLDERS))
        .distinct()
    )
    domain_sizes = values.groupBy("entity_name").agg(count("*").alias("value_count"))
    domains = materialize(
        lookup_join(values, domain_sizes, "entity_name").select(
            "value", *_ENTITY_COLUMNS
        )
    )

    overlaps = (
        tiled_join(
            materialize(_candidate_pairs(domains, min_shared, min_coverage)),
            values,
            ["entity_name"],
        )
        .join(
            values.toDF("matched_entity_name", "value"),
            ["matched_entity_name", "value"],
        )
        .groupBy(
            "entity_name", "matched_entity_name", "value_count", "matched_value_count"
        )
        .agg(count("*").alias("shared_values"))
        .withColumn("coverage", col("shared_values") / col("value_count"))
        .filter(
            (col("shared_values") >= min_shared) & (col("coverage") >= min_coverage)
        )
    )
    match_order = [
        desc("shared_values"),
        desc("matched_value_count"),
        "matched_entity_name",
    ]
    return top_per_group(overlaps, ["entity_name"], match_order, 1).drop("rank")


def _candidate_pairs(
    domains: DataFrame, min_shared: int, min_coverage: float
) -> DataFrame:
    """Return candidate pairs of a name and a name with a larger domain, with both sizes. Every best match is included.

    Assigning each value to the largest domain that contains it (its ``owner``) gives a lower bound on the best overlap.
    If one owner has all of a name's shareable values, it is the match, which avoids comparing duplicate domains
    pairwise. Otherwise prefix filtering applies: a candidate that reaches the bound is missing at most
    ``shareable - bound`` values, so it must contain one of the rarest ``shareable - bound + 1``.
    """
    largest_domain = min_by(
        struct(*_ENTITY_COLUMNS), struct(-col("value_count"), "entity_name")
    )
    owners = domains.groupBy("value").agg(
        count("*").alias("holders"), largest_domain.alias("owner")
    )
    shareable = materialize(
        lookup_join(domains, owners, "value").filter("entity_name != owner.entity_name")
    )
    counts = (
        shareable.groupBy(*_ENTITY_COLUMNS, "owner").count().groupBy(*_ENTITY_COLUMNS)
    )
    bounds = materialize(
        counts.agg(
            F.sum("count").alias("shareable"),
            F.max("count").alias("credited"),
            F.min("owner").alias("owner"),
        )
    )
    resolved = bounds.filter("credited = shareable").select(*_ENTITY_COLUMNS, "owner.*")

    bound = greatest(
        "credited", lit(min_shared), floor(col("value_count") * min_coverage)
    )
    unresolved = materialize(
        shareable.join(
            bounds.filter("credited < shareable").drop("owner"), _ENTITY_COLUMNS
        )
    )
    by_rarity = with_group_row_number(
        unresolved, "entity_name", ["holders", "value"], "place"
    )
    prefixes = by_rarity.filter(col("place") <= col("shareable") - bound + 1).select(
        "value", *_ENTITY_COLUMNS
    )
    candidates = tiled_join(
        materialize(prefixes), domains.toDF("value", *_MATCH_COLUMNS), ["value"]
    ).filter(
        "matched_value_count > value_count or (matched_value_count = value_count and matched_entity_name < entity_name)"
    )
    return (
        candidates.select(*_ENTITY_COLUMNS, *_MATCH_COLUMNS).distinct().union(resolved)
    )
