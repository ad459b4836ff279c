"""Exact similarity join that finds published tables with near-identical columns across datasets.

Tables with the same column names share a column set (identified by ``shape``), which is compared only once. Candidate
pairs come from prefix filtering: with names sorted by ascending frequency, two similar sets must overlap in their
prefixes. No qualifying pair is missed, and very common names rarely generate candidates (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008).
"""

from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from metamart.distributed.joins import lookup_join, tiled_join
from metamart.functions.collections import array_or_empty
from metamart.functions.text import fold
from metamart.operators.nodes import extract_published_models
from metamart.storage.scratch import materialize

# Minimum Jaccard similarity between the column names of two tables.
MIN_SIMILARITY = Fraction(7, 10)
MIN_COLUMNS = 4
# Column sets up to this size must share two prefix names instead of one. This does not affect the result.
NARROW_COLUMNS = 40

_PAIR_SIDES = ("first", "second")


def similar_tables(manifests: DataFrame) -> DataFrame:
    """Return one row per similar pair, ordered left to right by datasource, with intersection and union sizes."""
    names = array_sort(
        array_distinct(transform("column_names", lambda name: fold(name)))
    )
    tables = materialize(
        extract_published_models(manifests, "column_names")
        .select("datasource", "unique_id", names.alias("names"))
        .filter(size("names") >= MIN_COLUMNS)
        .withColumn("shape", unhex(sha2(to_json("names"), 256)))
    )

    def alias_tables(side: str) -> DataFrame:
        return tables.drop("names").toDF(
            f"{side}_datasource", f"{side}_unique_id", f"{side}_shape"
        )

    left = lookup_join(
        alias_tables("left"), _similar_column_sets(_shapes(tables)), "left_shape"
    )
    return (
        tiled_join(left, alias_tables("right"), ["right_shape"])
        .filter("left_datasource < right_datasource")
        .select(
            "left_datasource",
            "left_unique_id",
            "right_datasource",
            "right_unique_id",
            "shared_columns",
            "all_columns",
        )
    )


def _shapes(tables: DataFrame) -> DataFrame:
    """Return the distinct column sets, each with its ``names`` sorted by ascending frequency."""
    set_members = (
        tables.select("shape", "names")
        .distinct()
        .select("shape", explode("names").alias("name"))
    )
    names_by_frequency = sort_array(collect_list(struct("count", "name")))["name"]
    with_counts = lookup_join(set_members, set_members.groupBy("name").count(), "name")
    return materialize(
        with_counts.groupBy("shape").agg(names_by_frequency.alias("names"))
    )


def _similar_column_sets(column_sets: DataFrame) -> DataFrame:
    """Return every ordered pair of similar column sets, including self-pairs."""
    overlap = size(array_intersect("first_names", "second_names")).cast("long")
    orderings = (
        struct(col(a).alias("left_shape"), col(b).alias("right_shape"))
        for a, b in permutations(_PAIR_SIDES)
    )
    return (
        _candidate_pairs(column_sets)
        .join(column_sets.toDF("first", "first_names"), "first")
        .join(column_sets.toDF("second", "second_names"), "second")
        .withColumn("shared_columns", overlap)
        .withColumn(
            "all_columns",
            size("first_names") + size("second_names") - col("shared_columns"),
        )
        .filter(_is_similar(col("shared_columns"), col("all_columns")))
        .select(
            inline(array_distinct(array(*orderings))), "shared_columns", "all_columns"
        )
    )


def _candidate_pairs(column_sets: DataFrame) -> DataFrame:
    """Return unordered pairs of column sets that share a signature and have enough names after it to be similar."""

    def explode_signatures(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        signatures = column_sets.select(
            "shape", size("names"), inline(_prefix_signatures(min_overlap_ratio))
        )
        return signatures.toDF(side, f"{side}_width", "signature", f"{side}_room")

    # The smaller set needs a higher overlap ratio, so its shorter prefix prunes near misses before the join.
    smaller = explode_signatures("smaller", 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY))
    larger = explode_signatures("larger", MIN_SIMILARITY)
    max_overlap = least("smaller_room", "larger_room")
    return (
        tiled_join(smaller, larger, ["signature"])
        .filter("smaller_width <= larger_width")
        .filter(
            _is_similar(
                max_overlap, col("smaller_width") + col("larger_width") - max_overlap
            )
        )
        .select(least("smaller", "larger"), greatest("smaller", "larger"))
        .toDF(*_PAIR_SIDES)
        .distinct()
    )


def _is_similar(intersection_size: Column, union_size: Column) -> Column:
    return (
        intersection_size * MIN_SIMILARITY.denominator
        >= union_size * MIN_SIMILARITY.numerator
    )


def _prefix_signatures(min_overlap_ratio: Fraction) -> Column:
    """Hash a column set's prefix names, each with the maximum overlap (``room``) if they are the first shared names.

    A similar set lacks at most ``slack`` of the names, so the first shared name is among the first slack + 1 and the
    second among the first slack + 2. Two-name signatures are far more selective, but a wide set would produce too many
    of them. Sets that are wide, or could be similar to a wide one, therefore emit single-name signatures.
    """
    width = size("names")
    max_missing_ratio = 1 - min_overlap_ratio
    slack = floor(
        width * max_missing_ratio.numerator / max_missing_ratio.denominator
    ).cast("int")

    def signature(last_index: Column, *names: Column) -> Column:
        return struct(
            xxhash64(*names).alias("hash"),
            (len(names) + width - last_index - 1).alias("room"),
        )

    pairs = transform(
        F.slice("names", 1, slack + 2),
        lambda second, index: transform(
            F.slice("names", 1, index), lambda first: signature(index, first, second)
        ),
    )
    singles = transform(
        F.slice("names", 1, slack + 1), lambda name, index: signature(index, name)
    )
    return concat(
        array_or_empty(when(width <= NARROW_COLUMNS, flatten(pairs))),
        array_or_empty(when(_is_similar(width, lit(NARROW_COLUMNS + 1)), singles)),
    )
