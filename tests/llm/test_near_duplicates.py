import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from metamart.llm import frames
from metamart.llm.bag_minhash import Bags, occurrences, shingle_bags, minhash_signatures
from metamart.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tests.llm.samples import documents, edge_case_documents, random_text


def bag(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(rows):
    bags, cluster_by_doc = {doc_id: bag(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for a, b in combinations(bags, 2):
        if cluster_by_doc[a] != cluster_by_doc[b] and not bags[a].keys().isdisjoint(
            bags[b]
        ):
            if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
                target_id, source_id = sorted((cluster_by_doc[a], cluster_by_doc[b]))
                cluster_by_doc = {
                    doc_id: target_id if cluster_id == source_id else cluster_id
                    for doc_id, cluster_id in cluster_by_doc.items()
                }
    sizes = Counter(cluster_by_doc.values())
    return {
        (doc_id, cluster_id, sizes[cluster_id])
        for doc_id, cluster_id in cluster_by_doc.items()
    }


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = random_text(rng, rng.randint(0, 2))
    return " ".join(words)


@pytest.mark.parametrize("largest_weight", [1, 3, 1000])
def test_minhash_estimates_weighted_jaccard_similarity(largest_weight):
    rng = np.random.default_rng(largest_weight)
    elements = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    weights = rng.integers(0, largest_weight + 1, (2, 40))
    bag_indices, element_indices = np.nonzero(weights)
    signature_a, signature_b = minhash_signatures(
        Bags(
            bag_indices,
            elements[element_indices],
            weights[bag_indices, element_indices],
        ),
        2,
        20_000,
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.012
    )


def test_signature_is_independent_of_other_rows_in_batch():
    rng = random.Random(0)
    texts = ["one", random_text(rng, 7), "", random_text(rng, 3000), "la " * 500]
    batch_signatures = minhash_signatures(
        shingle_bags(pa.array(texts), 5), len(texts), 125
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            minhash_signatures(shingle_bags(pa.array([text.upper()]), 5), 1, 125)[0]
            == signature
        ).all()


def test_occurrence_sets_preserve_multiset_overlap():
    a, b = "x y " * 30 + "z", "x y " * 21
    set_a, set_b = (
        set(occurrences(shingle_bags(pa.array([text]), 5))) for text in (a, b)
    )
    assert (len(set_a & set_b), len(set_a | set_b)) == (
        (bag(a) & bag(b)).total(),
        (bag(a) | bag(b)).total(),
    )


def test_clusters_match_brute_force(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    original = random_text(rng, 150)
    template = random_text(rng, 100)
    boilerplate = random_text(rng, 90)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    with_boilerplate = [
        f"{boilerplate} {random_text(rng, rng.randint(5, 40))}" for _ in range(50)
    ]
    texts = [
        *[original] * 30,
        *(apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(90)),
        *(apply_random_edits(rng, template, rng.randint(1, 2)) for _ in range(60)),
        *chain,
        *with_boilerplate,
        *(apply_random_edits(rng, text, 1) for text in with_boilerplate[::2]),
        *("a b c d e " * repeats for repeats in (2, 10, 11, 30)),
        *("Short  ONE", "short one", "short two"),
    ]
    exactly_at_threshold = random_text(rng, 54).split()
    texts += [" ".join(exactly_at_threshold), " ".join(exactly_at_threshold[:44])]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert set(
        map(tuple, find_duplicate_clusters(documents(spark, rows)).collect())
    ) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    edge_cases = edge_case_documents()
    long_text = edge_cases[5][1]
    null_id_text = edge_cases[-1][1]
    docs_df = documents(
        spark,
        [
            *edge_cases,
            (9100, f"new start {long_text}"),
            (9101, null_id_text.upper()),
            (None, "alone"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [9001, 9003, 9004, 9005, 9006, 9007, 9008, 9009, 9009, 9101, None]
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []
