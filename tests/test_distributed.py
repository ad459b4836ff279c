"""Tests that compare the distributed primitives with naive implementations on skewed inputs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, spark_partition_id

from metamart.distributed import graph, walks
from metamart.distributed.graph import connected_components, page_rank
from metamart.distributed.joins import tiled_join
from metamart.distributed.ordering import (
    count_before,
    max_before,
    last_per_key,
    min_after,
    with_global_row_number,
    with_group_row_number,
    with_running_aggregates,
)
from metamart.distributed.reach import reachability_totals
from metamart.distributed.voting import suggest_labels
from tests.support.plain import shortest_path_lengths
from tests.support.tables import assert_rows_equal, create_dataframe, collect_rows

EDGES_SCHEMA = "src string, dst string"
GRAPH_SCHEMA = (
    "datasource string, parents map<string,array<string>>, starts array<string>"
)
EXAMPLES_SCHEMA = "owner string, item int, features array<string>, labels array<string>"


def random_edges(seed, num_vertices, count):
    rng = random.Random(seed)
    return [
        (f"v{rng.randrange(num_vertices)}", f"v{rng.randrange(num_vertices)}")
        for _ in range(count)
    ]


def chain_edges(length):
    return [(f"c{i + 1}", f"c{i}") for i in range(length)]


def test_tiled_join_matches_inner_join_and_spreads_hot_key(spark):
    left = [("hot", n) for n in range(90)] + [
        ("hot", 1),
        ("cold", 0),
        ("alone", 0),
        (None, 0),
    ]
    right = (
        [("hot", n) for n in range(40)] + [("cold", n) for n in range(25)] + [(None, 0)]
    )
    input_dfs = create_dataframe(spark, left, "k string, a int"), create_dataframe(
        spark, right, "k string, b int"
    )
    joined_df = tiled_join(*input_dfs, ["k"], tile_rows=10)
    assert_rows_equal(
        joined_df,
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key and key == right_key
        ],
    )
    partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 0.5 * partition_sizes.total()


def test_running_aggregates_match_window_over_full_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), time, rng.choice([None, rng.randrange(99)]))
        for time in rng.sample(range(900), 200)
    ]
    value_col = col("value")
    result_df = with_running_aggregates(
        create_dataframe(spark, rows, "k string, time int, value int"),
        ["k"],
        floor(col("time") / 20),
        ["time"],
        seen=count_before(value_col.isNotNull()),
        highest=max_before(value_col),
        lowest=min_after(value_col),
    )

    def build_expected_row(key, time, value):
        preceding = [v for k, t, v in rows if k == key and t < time and v is not None]
        following = [v for k, t, v in rows if k == key and t > time and v is not None]
        return (
            key,
            time,
            value,
            len(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert_rows_equal(result_df, [build_expected_row(*row) for row in rows])


def test_group_row_number_handles_large_and_small_groups(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {"hot": 900, "warm": 51, "edge": 50, "single": 1}
    df = create_dataframe(
        spark,
        [(key, -n) for key, size in sizes.items() for n in range(size)],
        "k string, order int",
    )
    expected = [(key, -n, size - n) for key, size in sizes.items() for n in range(size)]
    assert_rows_equal(
        with_group_row_number(df, "k", ["order"], "position", large=50), expected
    )


def test_global_row_number_spans_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).select("id", (-col("id")).alias("order"))
    assert_rows_equal(
        with_global_row_number(df, ["order"], "position"),
        [(n, -n, 5000 - n) for n in range(5000)],
    )


def test_last_per_key_keeps_entire_row_and_sorts_nulls_last(spark):
    rows = [("k", "b", 1), ("k", None, 2), ("k", "a", 9), ("j", "a", 1), ("j", "a", 3)]
    df = create_dataframe(spark, rows, "k string, a string, b int")
    assert_rows_equal(
        last_per_key(df, "k", ["a", "b"]), [("k", None, 2), ("j", "a", 3)]
    )


@pytest.mark.parametrize("edges_at_once", [2, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr(graph, "_EDGES_AT_ONCE", edges_at_once)
    edges = (
        chain_edges(40)
        + [("hub", f"s{n}") for n in range(60)]
        + random_edges(2, 60, 35)
    )
    undirected_edges = edges + [edge[::-1] for edge in edges]
    components = defaultdict(set)
    for vertex, component in collect_rows(
        connected_components(create_dataframe(spark, edges, EDGES_SCHEMA))
    ):
        components[component].add(vertex)
    expected = {
        frozenset({start, *shortest_path_lengths(undirected_edges, start)})
        for start, _ in edges
    }
    assert set(map(frozenset, components.values())) == expected


@pytest.mark.parametrize(
    ("shipped", "length"),
    [(1000, 150), (0, 5), (0, 20)],
    ids=["in tasks", "by joins", "deeper"],
)
def test_reachability_handles_cycles_and_long_chains(spark, shipped, length):
    edges = (
        chain_edges(length)
        + random_edges(3, 15, 30)
        + [(f"leaf{n}", f"stem{n % 70}") for n in range(90)]
    )
    weights = {vertex: len(vertex) * 7 for vertex, _ in edges[::2]}
    distances = defaultdict(dict)
    for start in dict(edges):
        for vertex, distance in shortest_path_lengths(edges, start).items():
            distances[vertex][start] = distance
    expected = [
        (
            v,
            len(by_start),
            sum(weights.get(start, 0) for start in by_start),
            max(by_start.values()),
        )
        for v, by_start in distances.items()
    ]
    weights_df = create_dataframe(spark, weights.items(), "vertex string, weight long")
    totals_df = reachability_totals(
        create_dataframe(spark, edges, EDGES_SCHEMA), weights_df, shipped
    )
    assert_rows_equal(totals_df, expected)


def test_reachability_does_not_collect_graph_to_driver(spark, monkeypatch):
    edges_df = create_dataframe(spark, chain_edges(300), EDGES_SCHEMA)
    weights_df = create_dataframe(spark, [("c300", 7)], "vertex string, weight long")
    with monkeypatch.context() as patch:
        for method in ("toArrow", "toPandas", "collect", "toLocalIterator"):
            patch.setattr(
                type(edges_df),
                method,
                lambda *_: pytest.fail("rows left the executors"),
            )
        totals_df = reachability_totals(edges_df, weights_df)
    assert_rows_equal(totals_df, [(f"c{i}", 300 - i, 7, 300 - i) for i in range(300)])


def test_totals_by_label_emits_aggregates_instead_of_pairs(spark):
    length = 3000
    parents = {child: [parent] for child, parent in chain_edges(length)}
    graphs_df = create_dataframe(
        spark, [("deep", parents, list(parents))], GRAPH_SCHEMA
    ).withColumn("labels", expr("map('c0', 'root')"))
    expected = [("deep", f"c{i}", "root", 1, "c0", i, i) for i in range(1, length + 1)]
    expected += [
        ("deep", f"c{i}", None, i - 1, f"c{i - 1}", 1, i - 1)
        for i in range(2, length + 1)
    ]
    assert_rows_equal(walks.totals_by_label(graphs_df, upward=True), expected)


def test_vertex_is_not_its_own_ancestor_in_cycle(spark):
    graphs_df = create_dataframe(
        spark,
        [("d", {"a": ["b"], "b": ["a"], "c": ["d"], "d": ["e"]}, ["a", "c", "d"])],
        GRAPH_SCHEMA,
    )
    assert_rows_equal(
        walks.find_ancestors_of_any(graphs_df), [("d", vertex) for vertex in "bde"]
    )


@pytest.mark.parametrize(
    "edges",
    [chain_edges(3), sorted(set(random_edges(4, 12, 20) + chain_edges(25)))],
    ids=["short", "cyclic"],
)
def test_page_rank_matches_power_iteration(spark, edges):
    vertices = sorted({"isolated", *(endpoint for edge in edges for endpoint in edge)})
    out_degree, scores = Counter(src for src, _ in edges), dict.fromkeys(
        vertices, 1 / len(vertices)
    )
    for _ in range(20):
        base_score = (
            0.15
            + 0.85
            * sum(scores[vertex] for vertex in vertices if not out_degree[vertex])
        ) / len(vertices)
        scores = {
            v: base_score
            + 0.85
            * sum(scores[src] / out_degree[src] for src, dst in edges if dst == v)
            for v in vertices
        }
    ranks_df = page_rank(
        create_dataframe(spark, list(zip(vertices)), "vertex string"),
        create_dataframe(spark, edges, EDGES_SCHEMA),
    )
    assert_rows_equal(ranks_df, scores.items())


def test_traversals_have_no_depth_limit_and_partition_large_graphs(spark):
    length = 2500
    parents = {child: [parent, parent, None] for child, parent in chain_edges(length)}
    graphs_df = create_dataframe(
        spark, [("deep", parents, list(parents)), ("bare", None, None)], GRAPH_SCHEMA
    )
    partition_stats = collect_rows(
        walks.find_ancestors(graphs_df)
        .groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("distance"))
    )
    assert len(partition_stats) > 1
    assert (
        sum(pair_count for _, pair_count, _ in partition_stats)
        == length * (length + 1) // 2
    )
    assert max(max_distance for _, _, max_distance in partition_stats) == length
    assert_rows_equal(
        walks.topological_levels(graphs_df),
        [("deep", f"c{i}", i) for i in range(1, length + 1)],
    )
    cyclic_df = create_dataframe(
        spark,
        [("ring", parents | {"c0": [f"c{length}"], "tail": ["c5"]}, None)],
        GRAPH_SCHEMA,
    )
    assert_rows_equal(
        walks.find_cycles(cyclic_df),
        [("ring", f"c{i}", "c0", length + 1) for i in range(length + 1)],
    )


def suggestions(spark, examples, count=1):
    suggestions_df = suggest_labels(
        create_dataframe(spark, examples, EXAMPLES_SCHEMA), "owner", count
    )
    return {
        (owner, item): labels
        for owner, item, labels in collect_rows(
            suggestions_df, "owner", "item", "suggestions"
        )
    }


def test_suggestions_exclude_labels_from_own_group(spark):
    other_groups = [
        (f"g{n}", item, [word], [word.upper()])
        for n in range(30)
        for item, word in enumerate("abb")
    ]
    dominant_group = [("loud", item, ["a", "private"], ["OWN"]) for item in range(200)]
    actual = suggestions(
        spark, [*other_groups, *dominant_group, ("new", 0, ["unheard"], [])], count=2
    )
    assert {actual["loud", item] for item in range(200)} == {("A", "B")}
    assert actual["g0", 1][0] == "B"
    assert len(actual["new", 0]) == 2


def test_suggestions_are_empty_only_when_no_other_group_has_labels(spark):
    actual = suggestions(
        spark, [("only", 0, ["a"], ["A"]), *((f"g{n}", 0, [], []) for n in range(60))]
    )
    assert actual.pop(("only", 0)) == ()
    assert set(actual.values()) == {("A",)}
