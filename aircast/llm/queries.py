"""Queries that run each operator on a full table in a data directory, using the production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from aircast.llm import bpe, chat, warc
from aircast.llm.exact_dedup import find_exact_duplicates
from aircast.llm.labelled import in_fold
from aircast.llm.line_dedup import deduplicate_lines
from aircast.llm.packing import pack_documents
from aircast.llm.quality import QUALITY_THRESHOLD, QualityModel, fit_quality_model
from aircast.llm.search import quantize, search_top_k
from aircast.llm.simhash import find_near_duplicates
from aircast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity_model
from aircast.sources.scratch import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_ID_STRIDE = 100

# Holdout folds excluded from training, as (number of folds, remainder).
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (4, 2)

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
    text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % {QUERY_ID_STRIDE} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings`, `pages` or `conversations` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with later occurrences of repeated line runs removed, regardless of length."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents"), min_chars=1
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, then compute counts and digests of each one's turns and loss targets.

    Single-section conversations are aggregated in the task that formatted them. Only longer ones need another shuffle.
    """
    windows = chat.format_chats(turns).withColumn("turns", chat.extract_new_turns())
    single_section = windows.filter(col("n_sections") == 1).groupBy(
        "conv_id", "section"
    )
    multi_section = windows.filter(col("n_sections") > 1).groupBy("conv_id")
    return _digest_windows(single_section).union(_digest_windows(multi_section))


def _digest_windows(windows: GroupedData) -> DataFrame:
    turn_text = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    part = struct(
        "section",
        "window",
        array_join(turn_text, "").alias("turns"),
        chat.extract_loss_text().alias("loss"),
    )
    conversations = windows.agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(part)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("parts").alias("n_windows"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and its connected component at Hamming distance <= 2."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 quantised embeddings by inner product for every 100th id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(col("embedding"))
    )
    return search_top_k(
        vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), vectors, k=10
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, normalise them into `<out_dir>/indexed`, and summarise the records read back."""
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        f"{resolve_output_folder(spark)}/whole",
    )
    indexed_dir = f"{resolve_output_folder(spark, out_dir)}/indexed"
    warc.normalise_archives(archives, indexed_dir)
    return warc.resolve_revisits(warc.read_archives(spark, indexed_dir))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its group of exact duplicates."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in packed training sequences of 512 to 8,192 words."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text.

    The tokenizer defaults to `TOKENIZER_FILE` in the local directory set by the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = (
        tokenizer_path
        or f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
    )
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _classify_documents(
        docs,
        train_quality_model(docs, data_dir).score(),
        QUALITY_THRESHOLD,
        QUALITY_HOLDOUT,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _classify_documents(
        docs,
        train_toxicity_model(docs, data_dir).score(),
        TOXICITY_THRESHOLD,
        TOXICITY_HOLDOUT,
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the `docs` that have labels in `data_dir`, excluding the holdout fold."""
    return fit_quality_model(
        docs,
        _read_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_HOLDOUT),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the `docs` that have labels in `data_dir`, excluding the holdout fold."""
    return fit_toxicity_model(
        docs,
        _read_training_labels(docs.sparkSession, data_dir, "toxic", TOXICITY_HOLDOUT),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~in_fold(*holdout)).select(
        "doc_id", col(label_col).alias("label")
    )


def _classify_documents(
    docs: DataFrame, score: Column, threshold: float, holdout: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
