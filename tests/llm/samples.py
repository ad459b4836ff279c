"""Sample texts and helpers for the tests. All texts are synthetic."""

import random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row text_key document n_words failure_bits kept score label size count node bucket matches secrets token_ids"
    " digest original place part toxic family"
).split()


def random_text(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, blank and very long texts, unusual characters, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "12 345 !?"),
        (9005, "İstanbul ǅ \x00 😀 日本語のテキスト\u00a0e\u0301 end"),
        (9006, random_text(rng, 60_000)),
        (9007, "x" * 100_000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, random_text(rng, 20)),
        (9009, random_text(rng, 25)),
        (None, random_text(rng, 40)),
    ]


def create_dataframe(spark, rows, schema: str):
    """Create a DataFrame through Arrow so that reading it does not require a Python worker."""
    arrow_types = {
        "long": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "boolean": pa.bool_(),
    }
    arrow_schema = pa.schema(
        [
            (name, arrow_types[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("unrelated") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string")
    )


def run_reference_sql(query: str, tables_dir: str, table_name: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
        table_name
    )
    return sorted(connection.sql(query).fetchall())


def holdout_confusion_matrix(
    spark, predictions_df, tables_dir: str, label_column: str
) -> dict[tuple[int, int], int]:
    """Count held-out documents by true and predicted label."""
    labelled_df = predictions_df.filter("held_out").join(
        spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id"
    )
    counts = {
        (row[0], row[1]): row[2]
        for row in labelled_df.groupBy(label_column, "predicted").count().collect()
    }
    return {
        (actual, predicted): counts.get((actual, predicted), 0)
        for actual in (0, 1)
        for predicted in (0, 1)
    }
