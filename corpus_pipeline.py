"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory containing the labels. Every
stage except the last returns a subset of the `documents` rows, unmodified.
"""

from pyspark.sql import DataFrame, SparkSession

from aircast.llm.exact_dedup import drop_exact_duplicates
from aircast.llm.packing import pack_documents
from aircast.llm.quality import drop_low_quality
from aircast.llm.queries import (
    train_quality_model,
    read_corpus_table,
    train_toxicity_model,
)
from aircast.llm.simhash import drop_near_duplicates
from aircast.llm.toxicity import drop_toxic
from aircast.sources.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the first document for each distinct text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each connected component of SimHash matches."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality_classifier", quality),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
