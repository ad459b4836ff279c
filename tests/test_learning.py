"""Tests for approximate query error bounds and for ML predictions against baselines on held-out datasets."""

from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from metamart.queries import discovery, estimates, suggestions
from tests.support.plain import (
    column_types,
    columns,
    get_object_at,
    fold,
    models,
    plain_catalog,
    size,
    tags,
)
from tests.support.tables import (
    assert_rows_equal,
    collect_rows,
    read_stored_rows,
    write_documents,
)

ALTERNATE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_distinct_counts_are_within_five_percent(spark, tables):
    columns_by_period = defaultdict(set)
    for name, uploads in plain_catalog(tables).history["catalog"].items():
        for upload, column in (
            (upload, column) for upload in uploads for column in columns(upload.doc)
        ):
            for period in ("all", f"{upload.uploaded_at:%Y-%m}"):
                columns_by_period[period].add((name, *column))
    rows = collect_rows(estimates.approx_distinct_columns(spark, tables))
    assert sorted(row[0] for row in rows) == sorted(columns_by_period)
    for period, *estimated in rows:
        exact = [
            len({column[part] for column in columns_by_period[period]})
            for part in (slice(2), slice(3), 2)
        ]
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    reference = plain_catalog(tables)
    documents = reference.manifests.values()
    values = {
        "manifest_bytes": [
            size(reference.history["manifest"][name][-1].body)
            for name in reference.manifests
        ],
        "nodes_per_manifest": [
            len(get_object_at(document, "nodes")) for document in documents
        ],
        "columns_per_model": [
            len(get_object_at(node, "columns"))
            for doc in documents
            for node in models(doc).values()
        ],
    }
    rows = collect_rows(estimates.approx_size_quantiles(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(product(values, (50, 90, 99)))
    for metric, percentile, count, estimate in rows:
        assert count == len(values[metric]) and estimate in values[metric]
        assert (
            sum(value <= estimate for value in values[metric])
            >= (percentile - 0.5) / 100 * count - 1
        )
        assert (
            sum(value < estimate for value in values[metric])
            <= (percentile + 0.5) / 100 * count + 1
        )


def assert_frequent_names(spark, tables):
    exact = Counter(
        fold(name)
        for catalog in plain_catalog(tables).catalogs.values()
        for _, name in columns(catalog)
    )
    total = exact.total()
    rows = collect_rows(estimates.approx_frequent_column_names(spark, tables))
    assert (
        set()
        < {name for name, count in exact.items() if count >= 0.002 * total}
        <= {row[0] for row in rows}
    )
    for name, estimate, reported_total in rows:
        assert reported_total == total and exact[name] >= 0.001 * total >= abs(
            estimate - exact[name]
        )


def test_finds_frequent_names_and_excludes_rare_names(spark, tables):
    assert_frequent_names(spark, tables)


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_catalog(index):
        names = [f"own{index}.{n}" for n in range(200)] + [
            f"shared{n}" for n in range(1, 9) if index % n == 0
        ]
        return {"nodes": {"table": {"columns": dict.fromkeys(names)}}}

    assert_frequent_names(
        spark,
        write_documents(
            tmp_path, catalog={f"d{n}": make_catalog(n) for n in range(600)}
        ),
    )


def known_types(plain):
    observed = {
        (name, *key): dtype
        for name, doc in plain.catalogs.items()
        for key, dtype in column_types(doc).items()
    }
    declared = (
        (name, *key)
        for name, manifest in plain.manifests.items()
        for key in columns(manifest)
    )
    return {
        key: fold(observed[key]) if (observed.get(key) or "").strip() else None
        for key in declared
    }


def known_roles(plain):
    roles = defaultdict(set)
    for row in plain.mart_column_semantics():
        roles[row[:3]].add(row[3])
    declared = (
        (name, *key)
        for name, doc in plain.manifests.items()
        for key in columns({"nodes": models(doc)})
    )
    return {key: min(roles[key]) if len(roles[key]) == 1 else None for key in declared}


@pytest.mark.parametrize(
    ("query", "truth", "enough"),
    [
        (suggestions.predict_column_types, known_types, 1000),
        (suggestions.predict_semantic_roles, known_roles, 500),
    ],
    ids=["types", "roles"],
)
def test_held_out_predictions_beat_majority_class_baseline(
    spark, tables, sample_tables, tmp_path, query, truth, enough
):
    result_df = query(spark, tables, str(tmp_path))
    true_labels = truth(plain_catalog(tables))
    assert_rows_equal(
        result_df.select(result_df.columns[:4]),
        [(*key, label) for key, label in true_labels.items()],
    )
    label_counts = Counter(filter(None, true_labels.values()))
    rows = collect_rows(result_df)
    assert {row[4] for row in rows} <= set(label_counts)
    hits = sum(row[3] == row[4] for row in rows)
    [score] = read_stored_rows(tmp_path / "score")
    assert score == {
        "labelled": label_counts.total(),
        "hits": hits,
        "hit_rate": hits / label_counts.total(),
    }
    if tables == sample_tables:
        assert label_counts.total() >= enough
        assert hits >= max(label_counts.values()) + 0.2 * label_counts.total()


def test_held_out_tag_suggestions_beat_top_three_baseline(spark, tables, sample_tables):
    true_tags = {
        key: set(tags(node)) for key, node in plain_catalog(tables).published.items()
    }
    rows = collect_rows(suggestions.suggest_table_tags(spark, tables))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(tag_set)) for key, tag_set in true_tags.items()
    )
    for datasource, _, _, suggested in rows:
        assert len(suggested) == len(set(suggested)) == 3
        assert set(suggested) <= {
            tag
            for (other, _), tag_set in true_tags.items()
            if other != datasource
            for tag in tag_set
        }
    tag_sets = [tag_set for tag_set in true_tags.values() if tag_set]
    if tables == sample_tables:
        assert len(tag_sets) >= 300
        top_tags = {
            tag
            for tag, _ in Counter(
                tag for tag_set in tag_sets for tag in tag_set
            ).most_common(3)
        }
        hits = sum(bool(true_tags[row[:2]] & set(row[3])) for row in rows)
        assert hits >= sum(
            bool(tag_set & top_tags) for tag_set in tag_sets
        ) + 0.15 * len(tag_sets)


def test_tag_overlap_within_clusters_exceeds_baseline(spark, sample_tables):
    tag_sets = {
        name: set(tags(descriptor))
        for name, descriptor in plain_catalog(sample_tables).descriptors.items()
    }
    rows = collect_rows(discovery.cluster_datasets_by_topic(spark, sample_tables))
    clusters = {name: cluster for name, cluster, _ in rows}
    sizes = Counter(cluster for _, cluster, _ in rows)
    assert sorted(row[0] for row in rows) == sorted(tag_sets)
    assert all(
        cluster in range(20) and size == sizes[cluster] <= len(rows) / 3
        for _, cluster, size in rows
    )
    pairs = [
        (clusters[a] == clusters[b], bool(tag_sets[a] & tag_sets[b]))
        for a, b in combinations(tag_sets, 2)
        if tag_sets[a] and tag_sets[b]
    ]
    intra_cluster = [shares_tag for same_cluster, shares_tag in pairs if same_cluster]
    assert sum(intra_cluster) / len(intra_cluster) >= 3 * sum(
        shares_tag for _, shares_tag in pairs
    ) / len(pairs)


def test_duplicate_and_empty_texts_do_not_create_oversized_cluster(spark, tmp_path):
    titles = ["same words"] * 100 + [""] * 70 + ["something else"]
    descriptors = {
        f"d{index}": f"meta.title = '{title}'" for index, title in enumerate(titles)
    }
    rows = collect_rows(
        discovery.cluster_datasets_by_topic(
            spark, write_documents(tmp_path, descriptor=descriptors)
        )
    )
    assert len(rows) == len(titles)
    assert all(
        cluster in range(20) and size <= len(titles) / 3 for _, cluster, size in rows
    )
    assert len({cluster for name, cluster, _ in rows if int(name[1:]) < 100}) <= 3


def test_identical_texts_share_a_cluster_within_size_limit(spark, tmp_path):
    descriptors = {
        f"{title}{n}": f"meta.title = '{title}'"
        for title in ("rain", "trains")
        for n in range(10)
    }
    rows = collect_rows(
        discovery.cluster_datasets_by_topic(
            spark, write_documents(tmp_path, descriptor=descriptors)
        )
    )
    assert (
        len({(name[:4], cluster) for name, cluster, _ in rows})
        == len({cluster for _, cluster, _ in rows})
        == 2
    )


@pytest.mark.parametrize(
    "query", [suggestions.suggest_table_tags, discovery.cluster_datasets_by_topic]
)
def test_model_output_is_independent_of_partitioning(
    spark, sample_tables, settings, query
):
    expected = collect_rows(query(spark, sample_tables))
    settings(ALTERNATE_PARTITION_CONF)
    assert_rows_equal(query(spark, sample_tables), expected)
