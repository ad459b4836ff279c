"""Tests for finding related datasets, similar tables and entity synonyms without an all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest

from metamart.analytics import entity_matches, key_domains
from metamart.analytics.related import related_datasets
from metamart.operators.semantics import semantic_entities
from metamart.queries.joins import similar_tables, suggest_entity_matches
from metamart.sources.uploads import read_documents
from tests.support.tables import (
    assert_rows_equal,
    create_dataframe,
    model,
    collect_rows,
    write_documents,
)


@pytest.mark.parametrize(("rare_limit", "subset_limit"), [(50, 8), (4, 3)])
def test_related_datasets_are_exact_for_each_candidate_strategy(
    spark, rare_limit, subset_limit
):
    rng = random.Random(6)
    pool = [f"e{n}" for n in range(120)]
    weights = [1 / (n + 1) for n in range(120)]
    entity_sets = {
        f"d{n}": set(rng.choices(pool, weights, k=rng.choice([1, 2, 4, 14])))
        for n in range(150)
    }
    entity_sets |= {f"copy{n}": set(pool[100:112]) for n in range(70)}
    expected = []
    for datasource, names in entity_sets.items():
        overlaps = {
            other: names & other_names
            for other, other_names in entity_sets.items()
            if other != datasource
        }
        ranked = sorted(
            (-len(shared), other, min(shared))
            for other, shared in overlaps.items()
            if shared
        )
        expected += [
            (datasource, rank, other, -neg_count, min_name)
            for rank, (neg_count, other, min_name) in enumerate(ranked[:5], 1)
        ]
    rows = [
        (datasource, name)
        for datasource, names in entity_sets.items()
        for name in [*names, min(names), None]
    ]
    entities_df = create_dataframe(spark, rows, "datasource string, entity_name string")
    assert_rows_equal(
        related_datasets(entities_df, rare_limit=rare_limit, subset_limit=subset_limit),
        expected,
    )


def test_similar_tables_finds_all_pairs_across_column_counts(spark, tmp_path):
    rng, tables = random.Random(7), {}
    for width in (4, 5, 10, 30, 42, 50, 120):
        for variant in range(14):
            column_indexes = rng.sample(
                range(width), width - rng.randint(0, width // 3)
            )
            tables[f"d{variant % 10}", f"t{width}.{variant}"] = {
                "id",
                *(f"c{width}.{index}" for index in column_indexes),
            }
    manifests = {datasource: {"nodes": {}} for datasource, _ in tables}
    for (datasource, unique_id), names in tables.items():
        manifests[datasource]["nodes"][unique_id] = model(
            "ID", *(rng.choice([name, name.upper()]) for name in sorted(names))
        )
    pairs = [
        (*a, *b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sorted(tables.items()), 2)
    ]
    expected = [
        pair for pair in pairs if pair[0] != pair[2] and 10 * pair[4] >= 7 * pair[5]
    ]
    assert_rows_equal(
        similar_tables(spark, write_documents(tmp_path, manifest=manifests)), expected
    )


def get_entity_matches(spark, directory, keys):
    """Write one table per ``(entity name, key column, type)`` and return the suggested matches by descending score."""
    manifests, catalogs = {}, {}
    for index, (name, column, data_type) in enumerate(keys):
        semantic_model = {
            "node_relation": {"alias": "t"},
            "entities": [{"name": name, "expr": column}],
        }
        manifests[f"d{index}"] = {"semantic_models": {"s": semantic_model}}
        catalogs[f"d{index}"] = {
            "nodes": {f"model.d{index}.t": {"columns": {column: {"type": data_type}}}}
        }
    matches_df = suggest_entity_matches(
        spark, write_documents(directory, manifest=manifests, catalog=catalogs)
    )
    return collect_rows(
        matches_df.orderBy("score", ascending=False),
        "entity_name",
        "matched_entity_name",
        "types_match",
    )


def test_entities_with_same_key_match_most_frequent_name(spark, tmp_path):
    keys = [
        ("city", "city_id", "INTEGER"),
        ("city", "city_id", "INTEGER"),
        ("City", "CITY_ID", "integer"),
        ("town", "city_id", "INTEGER"),
        ("home_city", "coalesce(t.city_code, 0)", None),
        ("unlikely", "city_no", "DATE"),
        ("shop", "shop_id", "INTEGER"),
        ("order", "id", "INTEGER"),
        ("item", "id", "INTEGER"),
        (None, "city_id", "INTEGER"),
    ]
    expected = [
        ("City", "city", True),
        ("town", "city", True),
        ("home_city", "city", None),
    ]
    # A type mismatch prevents a match with city, but not with home_city, whose type is unknown.
    expected += [("unlikely", "home_city", None)]
    assert get_entity_matches(spark, tmp_path, keys) == expected


def test_name_variants_match_regardless_of_key_column(spark, tmp_path):
    keys = [
        (name, "id", None)
        for name in (
            "customer",
            "customer",
            "Customer",
            "customers",
            "order",
            "order_item",
        )
    ]
    keys += [
        ("prefecture", "pref_code", None),
        ("Prefecture", "prefecture_code", None),
        ("client", "customerId", None),
    ]
    expected = {
        "Customer": "customer",
        "customers": "customer",
        "client": "customer",
        "prefecture": "Prefecture",
    }
    assert {
        name: match for name, match, _ in get_entity_matches(spark, tmp_path, keys)
    } == expected


def test_recovers_entity_name_masked_in_one_table(spark, sample_tables):
    documents = read_documents(spark, sample_tables)
    entities_df = semantic_entities(documents.manifests).dropna(
        subset=["entity_name", "table_unique_id"]
    )
    rows = entities_df.toArrow().to_pylist()
    tables_by_entity = defaultdict(set)
    for row in rows:
        tables_by_entity[row["entity_name"]].add(row["table_unique_id"])
    aliases = {
        name: f"hidden{index}"
        for index, name in enumerate(sorted(tables_by_entity))
        if len(tables_by_entity[name]) >= 3
    }
    for row in rows:
        if row["table_unique_id"] == min(tables_by_entity[row["entity_name"]]):
            row["entity_name"] = aliases.get(row["entity_name"], row["entity_name"])

    masked_df = create_dataframe(
        spark, [tuple(row.values()) for row in rows], entities_df.schema
    )
    matches_df = entity_matches.suggest_entity_matches(masked_df, documents.catalogs)
    suggested = dict(collect_rows(matches_df, "entity_name", "matched_entity_name"))
    is_correct = [
        suggested[alias] == name
        for name, alias in aliases.items()
        if alias in suggested
    ]
    assert len(aliases) >= 20
    assert sum(is_correct) >= 0.7 * len(aliases)
    assert sum(is_correct) >= 0.8 * len(is_correct)


def brute_force_best_matches(profiles_df, min_score):
    """Yield each best ``(name, match, score)`` by scoring a profile against all profiles ranked above it by usage."""

    def score(a, b):
        subject_score = (
            a.subject_share * b.subject_share if a.subject == b.subject else 0
        )
        x = tokens[a.entity_name]
        y = tokens[b.entity_name]
        column_score = (0.5 if a.is_plain else 1) if a.key_column == b.key_column else 0
        type_score = (
            0.5 if None in (a.data_type, b.data_type) else a.data_type == b.data_type
        )
        secondary_score = len(x & y) / max(len(x | y), 1) + column_score + type_score
        return round(
            0.4 * (1 if a.stem == b.stem else subject_score) + 0.2 * secondary_score, 6
        )

    ranked = [SimpleNamespace(**row.asDict()) for row in profiles_df.collect()]
    ranked.sort(key=lambda profile: (-profile.table_count, profile.entity_name))
    tokens = {
        profile.entity_name: set(profile.stem.split(" ")) - {""} for profile in ranked
    }
    for rank, profile in enumerate(ranked[1:], 1):
        scores = [score(profile, other) for other in ranked[:rank]]
        if max(scores) >= min_score:
            yield profile.entity_name, ranked[
                scores.index(max(scores))
            ].entity_name, max(scores)


def test_names_match_each_other_when_most_frequent_name_matches_neither(
    spark, tmp_path
):
    keys = (
        [("city", "city_id", "INTEGER")] * 3
        + [("town", "city_code", "TEXT")] * 2
        + [("burg", "city_code", "TEXT")]
    )
    assert get_entity_matches(spark, tmp_path, keys) == [("burg", "town", True)]


@pytest.mark.parametrize("min_score", [0.1, 0.4, 0.5, 0.9])
def test_random_profile_matches_equal_brute_force(spark, monkeypatch, min_score):
    rng = random.Random(8)
    pool = [f"w{n}" for n in range(25)]
    rows = []
    for index in range(250):
        stem = " ".join(rng.sample(pool, rng.randint(1, 3)))
        is_plain = rng.random() < 0.3
        subject, share = (
            (stem, 1.0)
            if is_plain
            else (rng.choice(pool), rng.choice([0.25, 0.5, 1.0]))
        )
        key = (
            "id"
            if is_plain
            else rng.choice([f"{subject}_id", f"{subject}_code", "ref"])
        )
        data_type = rng.choice(["integer", "text", "date", None])
        rows.append(
            (
                f"e{index}",
                rng.randint(1, 5),
                key,
                data_type,
                stem,
                is_plain,
                subject,
                share,
            )
        )
    schema = "entity_name string, table_count long, key_column string, data_type string, stem string, is_plain boolean"
    profiles_df = create_dataframe(
        spark, rows, f"{schema}, subject string, subject_share double"
    )
    monkeypatch.setattr(entity_matches, "_profiles", lambda *_: profiles_df)
    matches_df = entity_matches.suggest_entity_matches(None, None, min_score)
    assert_rows_equal(
        matches_df.select("entity_name", "matched_entity_name", "score"),
        brute_force_best_matches(profiles_df, min_score),
    )


def test_large_catalog_matches_equal_brute_force(spark, sample_tables):
    tables = str(Path(sample_tables).with_name("sf0.1"))
    documents = read_documents(spark, tables)
    profiles_df = entity_matches._profiles(
        semantic_entities(documents.manifests), documents.catalogs
    )
    expected = list(brute_force_best_matches(profiles_df, entity_matches.MIN_SCORE))
    assert len(expected) > 300
    assert_rows_equal(
        suggest_entity_matches(spark, tables).select(
            "entity_name", "matched_entity_name", "score"
        ),
        expected,
    )


def get_value_matches(spark, domains):
    """Return ``(name, match, shared values)`` rows for one table per name, with key values taken from ``domains``."""
    entity_rows = [("d", name, "k", name) for name in domains]
    profile_rows = [
        ("d", name, "k", [f"v{value}" for value in values])
        for name, values in domains.items()
    ]
    entities_df = create_dataframe(
        spark,
        entity_rows,
        "datasource string, table_unique_id string, expr string, entity_name string",
    )
    profiles_df = create_dataframe(
        spark,
        profile_rows,
        "datasource string, unique_id string, column_name string, key_values array<string>",
    )
    matches_df = key_domains.match_entities_by_values(entities_df, profiles_df)
    return matches_df.select("entity_name", "matched_entity_name", "shared_values")


def test_shared_value_counts_toward_every_domain_containing_it(spark):
    domains = {
        "small": range(10),
        "close": range(1, 13),
        "wide": [*range(6), *range(100, 130)],
    }
    assert_rows_equal(
        get_value_matches(spark, domains), [("small", "close", 9), ("close", "wide", 5)]
    )


def test_value_matches_equal_brute_force(spark):
    rng, expected = random.Random(9), []
    domains = {
        f"e{n}": set(rng.sample(range(rng.choice([40, 400])), rng.randint(2, 30)))
        for n in range(120)
    }
    domains |= {f"copy{n}": set(range(1000, 1010)) for n in range(20)}
    ranked = sorted(domains, key=lambda name: (-len(domains[name]), name))
    for rank, name in enumerate(ranked[1:], 1):
        overlaps = [len(domains[name] & domains[other]) for other in ranked[:rank]]
        if max(overlaps) >= 3 and 5 * max(overlaps) >= len(domains[name]):
            expected.append(
                (name, ranked[overlaps.index(max(overlaps))], max(overlaps))
            )
    assert_rows_equal(get_value_matches(spark, domains), expected)
