import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

import corpus_pipeline
from metamart.llm import bpe, queries
from tests.llm.samples import (
    create_dataframe,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def write_tables(spark, tables_dir, rows, items):
    docs_df = create_dataframe(
        spark,
        [(n, text, None, "web", text and len(text) or None) for n, text in rows],
        DOCUMENTS_SCHEMA,
    )
    with_conflicting_columns(docs_df).write.parquet(f"{tables_dir}/documents.parquet")
    create_dataframe(spark, items, ITEMS_SCHEMA).write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(5)
    original = random_text(rng, 200)
    item = random_text(rng, 30)
    filler_text = random_text(rng, 40)
    rows = [
        (1, original),
        (2, original),
        (3, f"{original} and more"),
        (4, random_text(rng, 50).replace(" ", " ### ")),
        (5, f"{random_text(rng, 90)} {item} {random_text(rng, 90)}"),
        # Fake password, used only as test data.
        (6, f"{filler_text} password=hunter2hunter2 end"),
        *edge_case_documents(),
    ]
    tables_dir = write_tables(spark, tmp_path, rows, [(1, item)])
    docs_df = source_df = queries.read_table(spark, tables_dir, "documents")
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, tables_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == source_df.dtypes
        doc_ids_by_stage[name] = [
            row.doc_id for row in docs_df.select("doc_id").orderBy("doc_id").collect()
        ]
    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 2, 3, 5, 6, 9006, 9008, 9008, 9009, 9009],
        "near_dedup": [None, 1, 5, 6, 9006, 9008, 9009, 9009],
        "decontamination": [None, 1, 6, 9006, 9008, 9009, 9009],
        "secret_scan": [None, 1, 6, 9006, 9008, 9009, 9009],
    }
    redacted = f"{filler_text} password=[SECRET] end"
    assert docs_df.filter("doc_id = 6").select("text", "n_chars").collect() == [
        (redacted, len(redacted))
    ]
    decoded_df = bpe.decode(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, tables_dir),
        queries.default_tokenizer(),
    )
    assert set(decoded_df.collect()) == set(docs_df.select("doc_id", "text").collect())


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"]
        and result_df.collect() == []
    )


def make_drop_stage(doc_id, calls):
    """Return a named stage that drops `doc_id` and records its input files in `calls`."""

    def stage(spark, docs_df, tables_dir):
        calls.append(
            (doc_id, [Path(urlparse(file).path) for file in docs_df.inputFiles()])
        )
        return docs_df.filter(col("doc_id") != doc_id)

    return f"without_{doc_id}", stage


def test_run_deletes_only_intermediate_tables(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(n, calls) for n in range(3)]
    )
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(n, "text") for n in range(4)], [])
    )
    assert [row.doc_id for row in result_df.collect()] == [3]
    assert [{file.exists() for file in files} for _, files in calls] == [
        {True},
        {False},
        {False},
    ]


def test_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    def failing_stage(spark, docs_df, tables_dir):
        return docs_df.filter(
            when(col("doc_id") < 3, True).otherwise(
                raise_error("stopped while writing")
            )
        )

    calls, output_dir = [], str(tmp_path / "output")
    tables_dir = write_tables(spark, tmp_path, [(n, "text") for n in range(4)], [])
    stages = [make_drop_stage(n, calls) for n in range(3)]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages[0], ("without_1", failing_stage), stages[2]]
    )
    with pytest.raises(Exception, match="stopped while writing"):
        corpus_pipeline.run_resumably(spark, tables_dir, output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(corpus_pipeline, "create_session", lambda: spark)
    corpus_pipeline.main(["--tables", tables_dir, "--output", output_dir])
    assert [doc_id for doc_id, _ in calls] == [0, 1, 2]
    assert capsys.readouterr().out.splitlines()[-3:] == [
        f"without_{n}: {3 - n} documents" for n in range(3)
    ]
