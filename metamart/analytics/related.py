"""Find each dataset's exact top-k related datasets by shared entity names, without comparing all pairs.

Few datasets share a *rare* name, so they are paired with a self-join. For *common* names, ties go to the datasource
that sorts first, so of all datasets that contain a given set of names, only the first few can be a top match through
that set. A dataset with too many common names to enumerate their subsets probes them rarest first, and stops as soon
as no unseen candidate could beat its current matches.

Each strategy may underestimate a shared count but never overestimates it, and is exact for the true top matches.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    count,
    desc,
    explode,
    getbit,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from metamart.distributed.joins import lookup_join, partition_into_tiles
from metamart.distributed.ordering import top_per_group
from metamart.storage.scratch import materialize

# Pickle ``_top_matches_in_tile`` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A name is rare if at most this many datasets use it.
RARE_LIMIT = 50
# Subsets are enumerated for datasets with at most this many common names. Neither limit affects the result.
SUBSET_LIMIT = 8

_TILE_ROWS = 1000
_NAME_BATCH_SIZE = 4096
_MATCHES_SCHEMA = "common array<string>, related_datasource string, shared_entities long, first_entity string"


def related_datasets(
    entities: DataFrame,
    top_k: int = 5,
    rare_limit: int = RARE_LIMIT,
    subset_limit: int = SUBSET_LIMIT,
) -> DataFrame:
    """Return each dataset's ``top_k`` matches, with the number of shared entity names and the first in sort order."""
    profiles = _profiles(entities, rare_limit)
    # Request one extra match, because a dataset may match itself.
    common_matches = _match_by_common_names(
        profiles.filter(size("common") > 0), top_k + 1, subset_limit
    )
    matches = (
        lookup_join(profiles.select("datasource", "common"), common_matches, "common")
        .drop("common")
        .unionByName(_match_by_rare_names(profiles))
        .filter("datasource != related_datasource")
    )
    top_matches = _top_matches(matches, "datasource", top_k)
    return top_matches.select(
        "datasource", "rank", "related_datasource", "shared_entities", "first_entity"
    )


def _profiles(entities: DataFrame, rare_limit: int) -> DataFrame:
    """Return each dataset's sorted ``rare`` and ``common`` names, excluding names that no other dataset uses."""
    names = materialize(
        entities.select("datasource", "entity_name").dropna().distinct()
    )
    name_counts = (
        names.groupBy("entity_name").agg(count("*").alias("users")).filter("users > 1")
    )
    is_rare = col("users") <= rare_limit

    def collect_names(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("entity_name"))))

    per_dataset = lookup_join(names, name_counts, "entity_name").groupBy("datasource")
    return materialize(
        per_dataset.agg(
            collect_names(is_rare).alias("rare"),
            collect_names(~is_rare).alias("common"),
        )
    )


def _match_by_rare_names(profiles: DataFrame) -> DataFrame:
    rare_names = profiles.select(
        "datasource", "common", explode("rare").alias("entity_name")
    )
    shared_common_names = array_intersect("common", "related_common")
    return (
        rare_names.join(
            rare_names.toDF("related_datasource", "related_common", "entity_name"),
            "entity_name",
        )
        .groupBy("datasource", "related_datasource")
        .agg(
            (count("*") + F.max(size(shared_common_names))).alias("shared_entities"),
            F.min(least("entity_name", array_min(shared_common_names))).alias(
                "first_entity"
            ),
        )
    )


def _match_by_common_names(
    profiles: DataFrame, top_k: int, subset_limit: int
) -> DataFrame:
    """Return the datasets with the largest overlap with each distinct set of ``common`` names."""
    top_per_set = materialize(
        top_per_group(
            profiles.select("common", "datasource"), ["common"], ["datasource"], top_k
        )
    )
    name_sets = top_per_set.filter("rank = 1").select("common")
    candidates = top_per_set.select(
        "common", col("datasource").alias("related_datasource")
    )
    is_small = size("common") <= subset_limit
    matches = _top_matches(
        _match_by_subsets(
            name_sets.filter(is_small), candidates.filter(is_small), top_k
        ),
        "common",
        top_k,
    )
    if not name_sets.filter(~is_small).isEmpty():
        matches = _search_rarest_first(
            name_sets, candidates, is_small, materialize(matches), top_k
        )
    return matches.drop("rank")


def _match_by_subsets(
    name_sets: DataFrame, candidates: DataFrame, top_k: int
) -> DataFrame:
    masks = sequence(lit(1), F.pow(lit(2), size("common")).cast("int") - 1)
    subset = explode(
        transform(
            masks,
            lambda mask: F.filter("common", lambda _, bit: getbit(mask, bit) == 1),
        )
    )
    candidate_subsets = candidates.select("related_datasource", subset.alias("subset"))
    top_per_subset = top_per_group(
        candidate_subsets, ["subset"], ["related_datasource"], top_k
    )
    return lookup_join(
        name_sets.withColumn("subset", subset), top_per_subset, "subset"
    ).select(
        "common",
        "related_datasource",
        size("subset").cast("long").alias("shared_entities"),
        array_min("subset").alias("first_entity"),
    )


def _search_rarest_first(
    name_sets: DataFrame,
    candidates: DataFrame,
    is_small: Column,
    matches: DataFrame,
    top_k: int,
) -> DataFrame:
    """Update the top ``matches`` with the pairs in which at least one side is not small.

    Each iteration doubles the prefix of names probed per set. An unseen candidate contains none of that prefix, so a
    set is complete once its k-th match shares more names than remain to be probed.
    """
    name = explode("common").alias("entity_name")
    # Lane 1 is for small sets, which have already been compared with the small candidates.
    lane = is_small.cast("int").alias("lane")
    join_keys = ["entity_name", "lane"]
    postings = candidates.select(
        name, "related_datasource", col("common").alias("held"), lane
    )
    postings = postings.withColumn("lane", explode(sequence(lit(0), 1 - col("lane"))))
    set_members = name_sets.select(name, lane, "common")
    rarity_rank = row_number().over(
        Window.partitionBy("common").orderBy("count", "entity_name")
    )
    with_frequency = lookup_join(
        set_members, set_members.groupBy("entity_name").count(), "entity_name"
    )
    pending = materialize(with_frequency.withColumn("turn", rarity_rank))
    prefix_len = 1
    while not pending.isEmpty():
        prefix_len *= 2
        probes = pending.filter(col("turn") <= prefix_len).select(
            "entity_name", "lane", "common"
        )
        left, right, tile_keys = partition_into_tiles(
            probes, postings.join(probes, join_keys, "left_semi"), join_keys, _TILE_ROWS
        )
        tile_matches = left.groupBy(*tile_keys).cogroup(
            right.toDF(*right.columns).groupBy(*tile_keys)
        )
        tile_matches = tile_matches.applyInArrow(
            lambda lhs, rhs: _top_matches_in_tile(lhs, rhs, top_k), _MATCHES_SCHEMA
        )
        matches = materialize(
            _top_matches(
                matches.drop("rank").unionByName(tile_matches), "common", top_k
            )
        )
        completed = matches.filter(
            (col("rank") == top_k)
            & (col("shared_entities") > size("common") - prefix_len)
        )
        pending = materialize(
            pending.filter(col("turn") > prefix_len).join(
                completed, "common", "left_anti"
            )
        )
    return matches


def _top_matches_in_tile(
    probes: pa.Table, candidates: pa.Table, top_k: int
) -> pa.Table:
    """Return the ``top_k`` candidates per probe set. Overlaps are a matrix product; only the top rows are emitted."""
    candidates = candidates.sort_by("related_datasource")
    probe_sets = probes["common"].combine_chunks()
    candidate_sets = candidates["held"].combine_chunks()
    names = probe_sets.flatten().unique()

    def build_incidence(name_lists: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
        column_idx = (
            pc.index_in(name_lists.flatten(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        matrix = np.zeros((len(name_lists), len(vocabulary) + 1), np.float32)
        matrix[pc.list_parent_indices(name_lists).to_numpy(), column_idx] = 1
        return matrix[:, :-1]

    overlaps = np.zeros((len(probe_sets), len(candidate_sets)), np.int64)
    for offset in range(0, len(names), _NAME_BATCH_SIZE):
        batch = names.slice(offset, _NAME_BATCH_SIZE)
        overlaps += (
            build_incidence(probe_sets, batch)
            @ build_incidence(candidate_sets, batch).T
        ).astype(np.int64)
    match_idx = np.argsort(-overlaps, axis=1, kind="stable")[:, :top_k].ravel()
    probe_idx = np.repeat(np.arange(len(probe_sets)), min(top_k, len(candidate_sets)))
    probe_names = probe_sets.to_pylist()
    candidate_names = list(map(set, candidate_sets.to_pylist()))
    first_shared = [
        next(name for name in probe_names[i] if name in candidate_names[j])
        for i, j in zip(probe_idx, match_idx)
    ]
    return pa.table(
        {
            "common": probe_sets.take(probe_idx),
            "related_datasource": candidates["related_datasource"].take(match_idx),
            "shared_entities": overlaps[probe_idx, match_idx],
            "first_entity": pa.array(first_shared, pa.string()),
        }
    )


def _top_matches(matches: DataFrame, group_key: str, top_k: int) -> DataFrame:
    best_match = F.max(struct("shared_entities", "first_entity")).alias("match")
    deduplicated = matches.groupBy(group_key, "related_datasource").agg(best_match)
    order = [desc("shared_entities"), "related_datasource"]
    return top_per_group(
        deduplicated.select(group_key, "related_datasource", "match.*"),
        [group_key],
        order,
        top_k,
    )
