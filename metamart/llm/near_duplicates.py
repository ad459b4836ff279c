"""Near-duplicate clustering by weighted Jaccard similarity of word shingles, without all-pairs comparison.

1. Compute LSH band keys from each text's BagMinHash signature and deduplicate exact copies.
2. Verify the members of each LSH bucket against a single leader, the member with the highest centrality. This
   resolves a group of near duplicates in time linear in its size.
3. Run the members of buckets that remain unresolved through an exact prefix filter, rarest shingles first, which
   skips shared boilerplate and pairs already known to be connected.
4. Compute the clusters as the connected components of the verified pairs.

Every pair is verified on the full multisets, so the only errors are false negatives from pairs that share no band. With
the default settings, that is 5 in 100,000 pairs at the threshold, and under 1 in a million at a similarity of 0.85 or more.

Words are split on whitespace and lowercased. Null and empty texts are duplicates of each other; other texts with no
words match only their exact duplicates. Each input row gets its own result, including duplicate rows and null ids.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    to_json,
)

from metamart.distributed.graph import connected_components
from metamart.distributed.joins import lookup_join, tiled_join
from metamart.llm.bag_minhash import (
    lsh_band_keys,
    occurrences,
    shingle_bags,
    minhash_signatures,
)
from metamart.llm.characters import to_list_array, text_chunks
from metamart.llm.frames import broadcast_if_small, join_on_text_key, text_key, texts
from metamart.storage.scratch import materialize, materialize_result

# Floating-point tolerance, so that pairs exactly at the threshold are not lost to rounding.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard threshold for near duplicates, and LSH banding parameters for candidate generation."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_components: int = 5

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap >= (self.threshold - _EPSILON) * (size + other_size - overlap)


def find_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size)`` for each row. ``class_id`` is the cluster's minimum ``doc_id``."""
    return materialize_result(
        lambda: _assign_clusters(documents, config).select(
            "doc_id", "class_id", "class_size"
        )
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum ``doc_id``, preserving all columns."""
    redundant_df = materialize_result(
        lambda: _find_redundant_documents(_assign_clusters(documents, config))
    )
    unique_df = join_on_text_key(documents, text_key(), redundant_df, "left_anti")
    tied_keys_df = redundant_df.filter("is_first")
    if tied_keys_df.isEmpty():
        return unique_df
    ties_df = join_on_text_key(documents, text_key(), tied_keys_df, "left_semi")
    ties_df = ties_df.select(text_key().alias("key"), struct("*").alias("row"))
    return unique_df.union(
        ties_df.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _find_redundant_documents(clusters_df: DataFrame) -> DataFrame:
    """Return documents that are not their cluster's representative, plus representatives that occur in multiple rows."""
    is_representative = col("doc_id").eqNullSafe(col("class_id")) & (
        col("text_key") == col("class_key")
    )
    by_document = clusters_df.filter("class_size > 1").groupBy("doc_id", "text_key")
    flagged_df = by_document.agg(
        bool_or(is_representative).alias("is_first"), count("*").alias("rows")
    )
    return flagged_df.filter("NOT is_first OR rows > 1")


def _assign_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    corpus_df = texts(documents, text_key().alias("text_key"))
    schema = "doc_id long, text_key binary, size long, buckets array<long>"
    sketches_df = materialize(
        corpus_df.mapInArrow(lambda batches: _sketch_batches(batches, config), schema)
    )
    distinct_df = materialize(
        sketches_df.groupBy("text_key", "size", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    pairs_df = _find_similar_pairs(corpus_df, distinct_df, config)
    edges_df = pairs_df.select(
        col("node").cast("string").alias("src"),
        col("other").cast("string").alias("dst"),
    )
    components_df = connected_components(edges_df).select(
        col("vertex").cast("long").alias("node"), "component"
    )

    duplicates_df = materialize(
        distinct_df.join(components_df, "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "text_key",
            "doc_id",
            "copies",
            "coalesce(component, string(node)) AS component",
        )
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "text_key"))
    clusters_df = duplicates_df.groupBy("component").agg(
        representative["doc_id"].alias("class_id"),
        representative["text_key"].alias("class_key"),
        F.sum("copies").alias("class_size"),
    )
    assignments_df = lookup_join(duplicates_df, clusters_df, "component").drop(
        "component", "doc_id", "copies"
    )
    return lookup_join(
        sketches_df.select("doc_id", "text_key"), assignments_df, "text_key", "left"
    ).withColumns(
        {
            "class_id": coalesce("class_id", "doc_id"),
            "class_size": coalesce("class_size", lit(1)),
        }
    )


def _find_similar_pairs(
    corpus_df: DataFrame, distinct_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified ``(node, other)`` edges that transitively connect all similar texts sharing an LSH bucket."""
    members_df = _bucket_members(distinct_df)
    member_keys_df = materialize(
        distinct_df.join(members_df, "node", "left_semi").select(
            "doc_id", "text_key", "node"
        )
    )
    member_texts_df = (
        join_on_text_key(corpus_df, col("text_key"), member_keys_df, "inner")
        .select("node", "text")
        .distinct()
    )
    bags_df = materialize(
        member_texts_df.mapInArrow(
            lambda batches: _shingle_batches(batches, config),
            "node long, bag array<long>",
        )
    )
    leader_edges_df = materialize(
        _verify_pairs(_leader_candidates(members_df, config), bags_df, config)
    )

    # `camp` is a provisional cluster id: the most central leader a text matches. Texts sharing it are already connected.
    provisional_df = leader_edges_df.groupBy("node").agg(
        max_by("other", struct("centrality", "other")).alias("camp")
    )
    assigned_df = members_df.join(provisional_df, "node", "left").select(
        "bucket", "node", coalesce("camp", "node").alias("camp")
    )
    buckets_df = assigned_df.groupBy("bucket").agg(
        ((count("*") > 2) & (F.min("camp") != F.max("camp"))).alias("divided")
    )
    unresolved_df = (
        lookup_join(assigned_df, buckets_df.filter("divided"), "bucket", "left_semi")
        .select("node", "camp")
        .distinct()
    )
    unresolved_bags_df = materialize(
        bags_df.join(broadcast_if_small(materialize(unresolved_df)), "node")
    )
    candidates_df = materialize(_prefix_candidates(unresolved_bags_df, config))
    return leader_edges_df.select("node", "other").union(
        _verify_pairs(candidates_df, unresolved_bags_df.drop("camp"), config)
    )


def _bucket_members(distinct_df: DataFrame) -> DataFrame:
    """Return the members of all LSH buckets that contain more than one text.

    A text's ``centrality`` is the total size of those buckets it belongs to, which is highest for the original in a
    group of near duplicates.
    """
    exploded_df = distinct_df.select(explode("buckets").alias("bucket"), "node", "size")
    shared_df = _filter_shared_keys(exploded_df, "bucket")
    return materialize(
        shared_df.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        )
    )


def _leader_candidates(members_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each ``node`` with the leader (``other``) of each of its buckets, pruning pairs whose sizes rule out a match."""
    size = col("size")
    other_size = col("other_size")
    leader = F.max(
        struct("centrality", col("node").alias("other"), size.alias("other_size"))
    )
    leaders_df = (
        members_df.groupBy("bucket")
        .agg(leader.alias("leader"))
        .select("bucket", "leader.*")
    )
    pairs_df = lookup_join(
        members_df.select("bucket", "node", "size"), leaders_df, "bucket"
    ).filter("node != other")
    passes_size_filter = config.reached(least(size, other_size), size, other_size)
    return (
        pairs_df.filter(passes_size_filter)
        .select("node", "other", "centrality")
        .distinct()
    )


def _prefix_candidates(bags_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate ``(node, other)`` candidate pairs across provisional clusters (``camp``) using prefix filtering.

    Shingles are ordered rarest first, and ``rest`` counts a text's remaining shingles from the current one onward.
    The overlap of two texts is at most the smaller ``rest`` at the first shingle they share.
    """
    shingles_df = bags_df.select(
        "node",
        "camp",
        F.size("bag").cast("long").alias("size"),
        explode("bag").alias("shingle"),
    )
    shared_df = _filter_shared_keys(shingles_df, "shingle")
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    size = col("size")
    in_prefix = config.reached(col("rest"), size, col("rest"))
    prefixes_df = materialize(
        shared_df.withColumn("rest", suffix_length).filter(in_prefix)
    )

    # The smaller text of a similar pair must satisfy the tighter overlap bound for two texts of its own size.
    in_short_prefix = config.reached(col("rest"), size, size)
    cluster_stats_df = prefixes_df.groupBy("shingle", "camp").agg(
        count("*").alias("texts"), bool_or(in_short_prefix).alias("has_smaller")
    )
    shingle_stats_df = cluster_stats_df.groupBy("shingle").agg(
        max_by("camp", struct("texts", "camp")).alias("main_camp"),
        ((count("*") > 1) & bool_or("has_smaller")).alias("open"),
    )
    postings_df = materialize(
        lookup_join(
            prefixes_df, shingle_stats_df.filter("open").drop("open"), "shingle"
        )
    )

    # The extra join key `lane` avoids self-joining each shingle's largest cluster: lane 1 pairs that cluster with
    # the other clusters, and lane 0 pairs the other clusters with all texts.
    in_largest_cluster = (col("camp") == col("main_camp")).cast("int")
    node_cols = ["node", "camp", "size", "rest"]
    smaller_df = postings_df.filter(in_short_prefix).select(
        "shingle", in_largest_cluster.alias("lane"), *node_cols
    )
    larger_df = postings_df.select(
        "shingle", explode(sequence(lit(0), 1 - in_largest_cluster)), *node_cols
    )
    larger_df = larger_df.toDF(
        "shingle", "lane", "other", "other_camp", "other_size", "other_rest"
    )
    passes_position_filter = config.reached(
        least("rest", "other_rest"), size, col("other_size")
    )
    pairs_df = tiled_join(smaller_df, larger_df, ["shingle", "lane"]).filter(
        "camp != other_camp AND size <= other_size"
    )
    ordered_pair = least("node", "other").alias("node"), greatest(
        "node", "other"
    ).alias("other")
    return pairs_df.filter(passes_position_filter).select(*ordered_pair).distinct()


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once, adding the key's frequency as ``count``."""
    return lookup_join(df, df.groupBy(key).count().filter("count > 1"), key)


def _verify_pairs(
    pairs_df: DataFrame, bags_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep candidate pairs whose exact weighted Jaccard similarity meets the threshold."""
    joined_df = pairs_df.join(bags_df, "node").join(
        bags_df.toDF("other", "other_bag"), "other"
    )
    overlap = F.size(array_intersect("bag", "other_bag"))
    overlaps_df = joined_df.select(
        *pairs_df.columns,
        inline(array(struct(overlap, F.size("bag"), F.size("other_bag"))))
    )
    overlaps_df = overlaps_df.toDF(*pairs_df.columns, "overlap", "size", "other_size")
    is_similar = config.reached(col("overlap"), col("size"), col("other_size"))
    return overlaps_df.filter(is_similar).select(pairs_df.columns)


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        bags = shingle_bags(chunk["text"], config.shingle_words)
        sizes = np.bincount(bags.owners, bags.weights, len(chunk)).astype(np.int64)
        band_keys = lsh_band_keys(
            minhash_signatures(bags, len(chunk), config.bands * config.band_components),
            config.bands,
        )
        buckets = to_list_array(
            band_keys[sizes > 0].ravel(), (sizes > 0) * config.bands
        )
        yield chunk.drop_columns("text").append_column(
            "size", pa.array(sizes)
        ).append_column("buckets", buckets)


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        bags = shingle_bags(chunk["text"], config.shingle_words)
        sizes = np.bincount(bags.owners, bags.weights, len(chunk)).astype(np.int64)
        yield pa.record_batch(
            {"node": chunk["node"], "bag": to_list_array(occurrences(bags), sizes)}
        )
