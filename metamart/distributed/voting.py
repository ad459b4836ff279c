"""Count-based label suggestion, using out-of-fold predictions so that a group's labels never leak into its own results.

Each feature votes for the labels that are more frequent with it than overall. Training is an aggregation and inference
is a join, so neither the vocabulary nor the label set has to fit on one machine. Votes are integers, so the result does
not depend on summation order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_union,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from metamart.distributed.joins import lookup_join
from metamart.distributed.ordering import top_per_group
from metamart.functions.collections import array_or_empty
from metamart.storage.scratch import materialize

NUM_FOLDS = 10
# Pseudo-count that smooths each feature's label rates towards the priors, so that rare features get weak votes.
SMOOTHING = 2
# Minimum increase over a label's prior for a feature to vote for it. Also bounds the number of votes per feature.
MIN_GAIN = 0.05

_VOTE_SCALE = 1_000_000


def suggest_labels(examples: DataFrame, group: str, count: int) -> DataFrame:
    """Replace each example's ``features`` array with ``suggestions``: up to ``count`` labels, best first.

    ``labels`` is the array of an example's known labels. Examples are hashed into folds by ``group``, and each fold is
    scored by a model trained on the other folds, so the suggestions are held-out predictions. Remaining slots are
    filled with the most frequent labels, and the suggestions are empty only if no other group has any label.
    """
    prepared = materialize(
        examples.withColumns(
            {
                "example": monotonically_increasing_id(),
                "fold": pmod(xxhash64(group), NUM_FOLDS).cast("int"),
                "features": array_distinct("features"),
                "labels": array_distinct("labels"),
            }
        )
    )
    labelled = prepared.filter(size("labels") > 0)
    priors = materialize(_label_priors(labelled))
    label_set_hash = when(
        size("labels") > 0, xxhash64(to_json(sort_array("labels")))
    ).alias("label_set")
    occurrences = prepared.select("example", "fold", label_set_hash, "features")
    occurrences = occurrences.withColumn("feature", explode("features")).drop(
        "features"
    )
    label_sets = (
        labelled.select(label_set_hash, "labels")
        .select("label_set", explode("labels").alias("label"))
        .distinct()
    )
    votes = _feature_votes(occurrences, label_sets, priors)
    grouped_votes = lookup_join(occurrences, votes, ["fold", "feature"]).groupBy(
        "example", "label"
    )
    predictions = _top_labels(
        grouped_votes.agg(F.sum("vote").alias("score")), "example", count
    )
    most_frequent = _top_labels(
        priors.withColumnRenamed("rate", "score"), "fold", count
    )
    defaults_by_fold = most_frequent.agg(
        map_from_entries(collect_list(struct("fold", "best")))
    ).scalar()
    fallback = coalesce(
        try_element_at(defaults_by_fold, "fold"), _fallback_label(labelled, group)
    )
    suggestions = F.slice(
        array_union(array_or_empty("best"), array_or_empty(fallback)), 1, count
    )
    result = prepared.join(predictions, "example", "left").withColumn(
        "suggestions", suggestions
    )
    return result.drop("example", "fold", "features", "best")


def _out_of_fold_counts(weight: Column) -> Column:
    """Aggregate to an array of each fold's out-of-fold sum of ``weight``, so that all folds are trained in one pass."""
    return array(
        *(
            F.sum(when(col("fold") != fold, weight).otherwise(0))
            for fold in range(NUM_FOLDS)
        )
    )


def _label_priors(labelled: DataFrame) -> DataFrame:
    """Return ``(fold, label, rate)``: the fraction of the other folds' labelled examples that have the label."""
    counts = _out_of_fold_counts(lit(1))
    return (
        labelled.withColumn("label", explode("labels"))
        .groupBy("label")
        .agg(counts.alias("counts"))
        .select("label", posexplode("counts").alias("fold", "count"))
        .filter("count > 0")
        .select(
            "fold",
            "label",
            try_divide("count", get(labelled.agg(counts).scalar(), "fold")).alias(
                "rate"
            ),
        )
    )


def _feature_votes(
    occurrences: DataFrame, label_sets: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return ``(fold, feature, label, vote)`` for the features that occur in each fold, trained on the other folds.

    Features that occur in only one fold can never vote. They are dropped, and identical label sets are pre-aggregated,
    before features are joined to labels.
    """
    feature_stats = materialize(
        occurrences.groupBy("feature")
        .agg(
            _out_of_fold_counts(isnotnull("label_set").cast("long")).alias("totals"),
            bit_or(expr("shiftleft(1, fold)")).alias("folds"),
        )
        .filter(bit_count("folds") > 1)
    )
    feature_count = get("totals", "fold")
    gain = (col("together") - feature_count * col("rate")) / (feature_count + SMOOTHING)
    return (
        occurrences.join(feature_stats, "feature", "left_semi")
        .groupBy("feature", "fold", "label_set")
        .count()
        .join(label_sets, "label_set")
        .groupBy("feature", "label")
        .agg(_out_of_fold_counts(col("count")).alias("counts"))
        .join(feature_stats, "feature")
        .select(
            "feature",
            "label",
            "totals",
            "folds",
            posexplode("counts").alias("fold", "together"),
        )
        .filter("together > 0 and getbit(folds, fold) = 1")
        .join(priors, ["fold", "label"])
        .filter(gain >= MIN_GAIN)
        .select(
            "fold", "feature", "label", floor(gain * gain * _VOTE_SCALE).alias("vote")
        )
    )


def _top_labels(scores: DataFrame, key: str, count: int) -> DataFrame:
    ranked = top_per_group(scores, [key], [desc("score"), "label"], count)
    return ranked.groupBy(key).agg(
        sort_array(collect_list(struct("rank", "label")))["label"].alias("best")
    )


def _fallback_label(labelled: DataFrame, group: str) -> Column:
    """Pick a label from the first or last labelled group, for when all labelled groups share the example's fold."""
    candidate = struct(
        col(group).alias("owner"), array(array_min("labels")).alias("labels")
    )
    min_max = labelled.agg(array(F.min(candidate), F.max(candidate))).scalar()
    return coalesce(
        *(when(min_max[i]["owner"] != col(group), min_max[i]["labels"]) for i in (0, 1))
    )
