"""Tests for physical plan structure, with broadcast joins disabled to simulate large inputs."""

import re

import pytest

from metamart.analytics import column_lineage, join_graph
from metamart.distributed import joins, voting
from metamart.operators import export
from metamart.operators.validation import get_upload_states
from metamart.plans import merge
from metamart.queries import discover_queries
from metamart.schemas import SERVED_SCHEMAS
from metamart.sources.uploads import UPLOAD_SCHEMA, UploadLog
from metamart.storage.scratch import materialize
from tests.support.plain import DECEMBER_START
from tests.support.tables import create_dataframe, model, upload

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def large_input(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def steps_of(monkeypatch):
    """Return a function that spies on a module's ``materialize`` and returns a live list of ``(input, result)`` pairs."""

    def spy_on(module):
        calls = []

        def materialize_spy(df):
            calls.append((df, materialize(df)))
            return calls[-1][1]

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return calls

    return spy_on


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_shuffle_keys(plan):
    return {
        tuple(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    }


@pytest.mark.parametrize(
    ("name", "json_parses", "toml_parses"),
    [
        ("mart_datasets", 1, 1),
        ("mart_schemas", 0, 1),
        ("mart_nodes", 1, 1),
        ("mart_sources", 1, 0),
        ("mart_lineage_edges", 1, 0),
        ("mart_semantic_models", 1, 0),
        ("mart_column_semantics", 1, 0),
        ("mart_search_entries", 1, 0),
        ("physical_columns", 1, 0),
        ("column_reconciliation", 2, 0),
        ("strict_value_violations", 2, 0),
        ("documentation_coverage", 1, 0),
        ("missing_artifacts", 2, 1),
    ],
)
def test_documents_are_parsed_once_and_shuffled_only_by_datasource(
    spark, odd_tables, plan_of, name, json_parses, toml_parses
):
    plan = plan_of(QUERIES[name](spark, odd_tables))
    assert extract_shuffle_keys(plan) == {("datasource",)}
    assert sum("xxhash64(body" in line for line in plan.splitlines()) == json_parses
    assert [op for op in extract_operators(plan) if re.search("Python|Arrow", op)] == [
        "ArrowEvalPython"
    ] * toml_parses
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
    } & set(extract_operators(plan))


def test_table_search_entries_do_not_read_columns_field(spark, odd_tables, plan_of):
    assert "columns" not in plan_of(QUERIES["table_search_entries"](spark, odd_tables))


def test_upload_history_is_parsed_only_for_unusable_documents(
    spark, odd_tables, plan_of
):
    plan = plan_of(get_upload_states(UploadLog(spark, odd_tables), "manifest"))
    assert plan.index("Join type: LeftSemi") < plan.index("xxhash64(body")


def test_window_sorts_full_rows_only_for_unindexed_columns(spark, odd_tables, plan_of):
    plan = plan_of(QUERIES["mart_columns"](spark, odd_tables))
    [window_input] = re.findall(r"\) Window\nInput \[\d+\]: \[(.*)\]", plan)
    assert set(re.findall(r"(\w+)#", window_input)) == {
        "datasource",
        "unique_id",
        "column_name",
        "row",
    }
    assert (
        plan.index("Join type: LeftSemi") < plan.index(") Window")
        and "CASE WHEN isnull(catalog_index" in plan
    )


def test_superseded_bodies_are_dropped_before_shuffle(spark, odd_tables, plan_of):
    plan = plan_of(UploadLog(spark, odd_tables).documents().manifests)
    assert plan.index("partial_max_by") < plan.index("Arguments: hashpartitioning")


def test_as_of_filter_is_pushed_down_to_scan(spark, odd_tables, plan_of):
    plan = plan_of(
        UploadLog(spark, odd_tables).as_of(DECEMBER_START).documents().manifests
    )
    assert re.search(r"PushedFilters: .*LessThan\(received_at", plan)


def test_registry_audit_prunes_body_column(spark, odd_tables, plan_of):
    assert "body" not in plan_of(QUERIES["registry_audit"](spark, odd_tables))


def test_top_k_limit_is_applied_before_shuffle(spark, odd_tables, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(QUERIES["search_completions"](spark, odd_tables)),
    )


def test_plan_size_is_independent_of_dataset_count(
    spark, odd_tables, sample_tables, plan_of
):
    small_ops, large_ops = (
        extract_operators(plan_of(QUERIES["export_nodes"](spark, tables)))
        for tables in (odd_tables, sample_tables)
    )
    assert small_ops == large_ops


def test_single_fold_features_are_filtered_before_label_join(spark, plan_of, steps_of):
    voting_calls = steps_of(voting)
    join_calls = steps_of(joins)
    examples_df = spark.range(0, 40, 1, 1).selectExpr(
        "id AS owner",
        "array('shared', concat('own', id)) AS features",
        "array('a', string(id % 3)) AS labels",
    )
    voting.suggest_labels(examples_df, "owner", 1)
    [features_df] = [df for _, df in voting_calls if "folds" in df.columns]
    assert [row.feature for row in features_df.collect()] == ["shared"]
    [(votes_df, _)] = join_calls
    plan = plan_of(votes_df)
    assert plan.index("Join type: LeftSemi") < plan.index("Left keys [1]: [label_set")


def test_hub_search_prunes_visited_bridges(spark, steps_of):
    calls = steps_of(join_graph)
    chain_df = spark.range(0, 6, 1, 1).selectExpr(
        "'d' AS datasource",
        "string(id) AS table_unique_id",
        "explode(array(string(id), string(id + 1))) entity_name",
    )
    assert sorted(
        row.hops for row in join_graph.join_paths_to_hub(chain_df).collect()
    ) == [0, 0, 1, 2, 3, 4]
    assert [df.count() for _, df in calls if "names" in df.columns] == [12, 7, 3]


def test_models_are_assembled_per_dataset_in_one_shuffle(spark, plan_of):
    keys_df = spark.range(0, 3, 1, 2).selectExpr(
        "string(id % 2) AS datasource", "string(id) AS unique_id"
    )
    nodes_df = keys_df.selectExpr("*", "array('c') AS published")
    with_sql_df = keys_df.filter("unique_id = '0'")
    items_df = with_sql_df.selectExpr("*", "explode(array(5, 2)) AS segment")
    models_df = column_lineage._assemble_models(
        nodes_df, with_sql_df.selectExpr("*", "true AS is_valid"), items=items_df
    )
    assert (
        extract_operators(
            plan_of(models_df.groupBy("datasource").agg({"items": "collect_list"}))
        ).count("Exchange")
        == 1
    )
    expected = [
        ("0", "0", ["c"], True, [(2,), (5,)]),
        ("0", "2", ["c"], None, []),
        ("1", "1", ["c"], None, []),
    ]
    assert sorted(models_df.collect()) == expected


def test_deduplicated_rows_are_diffed_without_extra_shuffle(spark, plan_of):
    df = spark.range(0, 9, 1, 2).selectExpr(
        *(f"string(id % 3) AS {name}" for name in SERVED_SCHEMAS.schema.names)
    )
    deduplicated_df = export.last_write_wins(df, SERVED_SCHEMAS)
    plan = plan_of(export.diff_rows(materialize(df), deduplicated_df, SERVED_SCHEMAS))
    assert (
        extract_operators(plan).count("Exchange") == 2
        and "row_number(), 1, Partial" in plan
    )


def test_text_fields_of_indexed_columns_are_not_shuffled(spark, odd_tables, plan_of):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
        plan_of(QUERIES["mart_columns"](spark, odd_tables)),
    )
    assert set(re.findall(r"(\w+)#", " ".join(exchange_inputs))) == {
        "datasource",
        "unique_id",
        "column_name",
        "row",
    }


def test_nested_values_are_serialized_before_lineage_traversal(spark):
    models_expr = (
        "array(named_struct('unique_id', 'm', 'is_valid', boolean(null))) AS models"
    )
    datasets_df = spark.range(1).selectExpr(
        "'d' AS datasource", models_expr, "1L AS starts", "array('統') AS held"
    )
    [chunk] = column_lineage._split_datasets(datasets_df).collect()
    assert chunk == (
        "d",
        '{"models":[{"unique_id":"m","is_valid":null}],"held":["統"]}',
        1,
        0,
    )


def test_merge_shuffles_bodies_only_by_datasource(spark, tmp_path, plan_of, steps_of):
    calls = steps_of(merge)
    mart = merge.IncrementalNodesMart(spark, str(tmp_path))
    rows = [tuple(upload(name, {"nodes": {"m": model()}}).values()) for name in "ab"]
    uploads_df = materialize(
        create_dataframe(spark, rows, UPLOAD_SCHEMA).selectExpr(
            "*", "'manifest' AS artifact"
        )
    )
    mart.merge(
        uploads_df, create_dataframe(spark, [("a",), ("b",)], "datasource string")
    )
    [latest_df] = [df for df, _ in calls if "body" in df.columns]
    assert extract_shuffle_keys(plan_of(latest_df)) == {("datasource",)}
    assert sorted(row.datasource for row in mart.table.read().collect()) == ["a", "b"]
