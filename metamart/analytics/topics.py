"""Cluster datasets by topic using spherical k-means on TF-IDF vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    count,
    exists,
    inline_outer,
    lit,
    pmod,
    struct,
    transform,
    unwrap_udt,
    when,
    xxhash64,
    zeroifnull,
)

from metamart.distributed.ordering import with_group_row_number
from metamart.functions.text import tokens
from metamart.operators.columns import column_text_field
from metamart.operators.flatten import join_documents, extract_section_array
from metamart.operators.nodes import NODE, is_model
from metamart.storage.scratch import checkpoint, materialize

TOPICS = 20
MIN_CAPACITY = 50
# Number of hashed features, which keeps the model size independent of the vocabulary size.
DIMENSIONS = 1 << 15
# Minimum document frequency. Rarer words characterise individual datasets rather than topics.
MIN_DATASETS = 3
DATASETS_PER_TASK = 20_000
MIN_TASKS = 8
SEED = 1


def cluster_datasets_by_topic(
    descriptors: DataFrame, manifests: DataFrame, num_topics: int = TOPICS
) -> DataFrame:
    """Return ``(datasource, cluster_id, cluster_size)`` per descriptor. Tags are held out for validation.

    Cluster capacity is a third of all datasets, and at least ``MIN_CAPACITY``. If a cluster overflows, for example due
    to mass duplicates, its farthest members are reassigned to their next-nearest centroid. This is the only way that
    two datasets with identical text can end up in different clusters.
    """
    hashing_tf = HashingTF(numFeatures=DIMENSIONS, inputCol="words", outputCol="counts")
    words = _dataset_words(descriptors, manifests).withColumn(
        "text_hash", xxhash64("words")
    )
    term_counts = materialize(hashing_tf.transform(words).drop("words"))
    clusters = term_counts.select("datasource", lit(0).alias("cluster_id"))
    if num_datasets := term_counts.count():
        capacity = max(MIN_CAPACITY, num_datasets // 3, -(-num_datasets // num_topics))
        clusters = _enforce_capacity(*_fit_k_means(term_counts, num_topics), capacity)
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    # Safe to broadcast: there is only one row per topic.
    return clusters.join(broadcast(sizes), "cluster_id").select(
        "datasource", "cluster_id", "cluster_size"
    )


def _dataset_words(descriptors: DataFrame, manifests: DataFrame) -> DataFrame:
    fields = ("name", "title", "description")
    models = F.filter(
        extract_section_array(
            "nodes", NODE.only("resource_type", *fields, columns=column_text_field())
        ),
        is_model,
    )
    model_texts = transform(
        models,
        lambda model: concat_ws(" ", *(model[name] for name in (*fields, "columns"))),
    )
    joined = join_documents(
        descriptors, manifests.select("datasource", model_texts.alias("models")), "left"
    )
    return joined.select(
        "datasource",
        tokens(concat_ws(" ", "title", "description", "models")).alias("words"),
    )


def _fit_k_means(
    term_counts: DataFrame, num_topics: int
) -> tuple[DataFrame, np.ndarray]:
    """Return ``(datasource, features, cluster_id)`` rows and the centroids. Zero vectors are assigned by text hash."""
    idf_model = IDF(
        minDocFreq=MIN_DATASETS, inputCol="counts", outputCol="weights"
    ).fit(term_counts)
    normalizer = Normalizer(inputCol="weights", outputCol="features")
    # K-means samples its initial centroids by row position, so partitioning and row order must depend only on the data.
    num_partitions = max(MIN_TASKS, idf_model.numDocs // DATASETS_PER_TASK)
    ordered = term_counts.repartition(
        num_partitions, "datasource"
    ).sortWithinPartitions("datasource")
    vectors = checkpoint(
        normalizer.transform(idf_model.transform(ordered)).select(
            "datasource", "features", "text_hash"
        )
    )
    is_nonzero = exists(unwrap_udt("features")["values"], lambda weight: weight > 0)
    nonzero_vectors = vectors.filter(is_nonzero)
    centroids = np.zeros((num_topics, DIMENSIONS))
    clusters = vectors.filter(~is_nonzero).withColumn(
        "cluster_id", pmod("text_hash", num_topics).cast("int")
    )
    if not nonzero_vectors.isEmpty():
        k_means = KMeans(
            k=num_topics,
            distanceMeasure="cosine",
            maxIter=12,
            seed=SEED,
            predictionCol="cluster_id",
        )
        model = k_means.fit(nonzero_vectors)
        clusters = clusters.union(model.transform(nonzero_vectors))
        centroids[: len(model.clusterCenters())] = model.clusterCenters()
    return materialize(clusters.drop("text_hash")), centroids


def _enforce_capacity(
    clusters: DataFrame, centroids: np.ndarray, capacity: int
) -> DataFrame:
    """Reassign the excess members of oversized clusters to the nearest cluster that is not marked full.

    Each pass marks the oversized clusters as full. There can be at most three of them.
    """
    full_ids: list[int] = []
    is_oversized = col("count") > capacity
    while oversized_ids := [
        row.cluster_id
        for row in clusters.groupBy("cluster_id").count().filter(is_oversized).collect()
    ]:
        if not full_ids:
            clusters = materialize(_with_centroid_similarity(clusters, centroids))
        full_ids += oversized_ids
        open_ids = [topic for topic in range(len(centroids)) if topic not in full_ids]
        candidates = transform(
            lit(open_ids),
            lambda topic: struct(-col("closeness")[topic], topic.alias("id")),
        )
        next_nearest = array_min(candidates)
        distances = clusters.withColumn(
            "distance", -col("closeness")[col("cluster_id")]
        )
        ranked = with_group_row_number(
            distances, "cluster_id", ["distance", "datasource"], "seat"
        )
        new_cluster_id = when(col("seat") > capacity, next_nearest["id"]).otherwise(
            col("cluster_id")
        )
        clusters = materialize(
            ranked.select("datasource", "closeness", new_cluster_id.alias("cluster_id"))
        )
    return clusters.select("datasource", "cluster_id")


def _with_centroid_similarity(clusters: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Replace ``features`` with the cosine similarity to each centroid. The broadcast centroids have a fixed size."""
    centroid_weights = pa.table(
        {"word": np.arange(DIMENSIONS, dtype=np.int32), "centres": list(centroids.T)}
    )
    vector = unwrap_udt("features")
    entries = arrays_zip(vector["indices"], vector["values"])
    weights = clusters.select("datasource", "cluster_id", inline_outer(entries))
    cosines = (
        F.round(zeroifnull(F.sum(col("weight") * col("centres")[t])), 9)
        for t in range(len(centroids))
    )
    return (
        weights.toDF("datasource", "cluster_id", "word", "weight")
        .join(
            broadcast(clusters.sparkSession.createDataFrame(centroid_weights)),
            "word",
            "left",
        )
        .groupBy("datasource", "cluster_id")
        .agg(array(*cosines).alias("closeness"))
    )
