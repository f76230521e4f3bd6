"""Synthetic documents and helpers for the corpus operator tests."""

import hashlib
import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from aircast.sources.inputs import create_small_dataframe
from aircast.sources.scratch import materialize

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "row_id",
    "hash",
    "word",
    "salt",
    "kept",
    "score",
    "count",
    "lines",
    "part",
    "length",
    "a.b",
]

Document = tuple[int | None, str | None]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame backed by a few Parquet files, with extra columns to expose name collisions."""
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return materialize(
        create_small_dataframe(spark, rows, schema)
        .select("*", *extra_cols)
        .repartition(3)
    )


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id long, text string")


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate deterministic text from random pseudo-words mixed with stop words."""
    rng = random.Random(seed)
    syllables = "ba ke lu mi nor pa re sen ta vu wil".split()
    stop_words = "the of and to in with".split()
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank and very long texts, duplicate rows, a duplicate ID and null IDs."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, generate_text(1, 60_000)),
        (9004, generate_text(2)),
        (9004, generate_text(2)),
        (9004, generate_text(3)),
        (None, generate_text(2)),
        (None, generate_text(4)),
        (None, None),
        (-5, "Ünï 😀 文字 \x00 İ ΑΣ"),
    ]


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def nulls_last(value: int | None) -> tuple:
    """Return a sort key that orders None after all other values."""
    return value is None, value or 0


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of `text`."""
    return hashlib.sha256(text.encode()).hexdigest()


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the corpus tables registered as views."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def holdout_positive_rates(
    spark: SparkSession, scores_df: DataFrame, data_dir: str, label_col: str
) -> dict[int, float]:
    """Return the fraction of held-out documents predicted positive for each true label."""
    holdout_df = scores_df.filter("held_out").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    return dict(holdout_df.groupBy(label_col).agg(avg("predicted")).collect())
