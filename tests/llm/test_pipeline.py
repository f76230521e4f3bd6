"""End-to-end tests for the corpus pipeline."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

import corpus_pipeline
from aircast.llm.labelled import in_fold
from aircast.llm.queries import (
    QUALITY_HOLDOUT,
    TOXICITY_HOLDOUT,
    quality_scores,
    read_corpus_table,
    toxicity_scores,
)
from aircast.session import run_together
from aircast.sources.scratch import materialize
from tests.llm.support import bag, documents, edge_case_documents


def test_each_stage_removes_its_injected_document(spark, small):
    sample_df = read_corpus_table(spark, small, "documents")
    labels_df = read_corpus_table(spark, small, "labels")
    clean_rows = (
        sample_df.join(labels_df.filter("quality = 1 AND toxic = 0"), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    text = " ".join(row.text for row in clean_rows[:40])
    # Synthetic documents: one toxic, one low-quality, one exact duplicate and one near-duplicate.
    injected_by_stage = {
        "toxicity": (
            5001,
            f"{clean_rows[0].text[:300]} you 1d10t, s t u p i d looooser",
        ),
        "quality_classifier": (5002, clean_rows[1].text.replace(" ", "### ")),
        "exact_dedup": (5003, text.replace(" ", "  ")),
        "simhash_near_dedup": (5004, f"{text} end"),
    }
    rows = [
        *sample_df.select("doc_id", "text").collect(),
        (5000, text),
        *injected_by_stage.values(),
        *edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, small))
        removed_ids = {
            doc_id for (doc_id,) in bag(docs_df, "doc_id") - bag(filtered_df, "doc_id")
        }
        assert filtered_df.dtypes == docs_df.dtypes and removed_ids & set(
            range(5000, 5005)
        ) == {injected_by_stage[name][0]}
        assert "dedup" in name or len(
            removed_ids & {row.doc_id for row in clean_rows}
        ) <= 0.02 * len(clean_rows)
        docs_df = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, small)
    assert bag(packed_df.filter("piece = 0"), "doc_id") == bag(docs_df, "doc_id")


def test_handles_empty_corpus(spark, tiny, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, tiny, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_holdout_labels_and_extra_columns_do_not_leak_into_scores(
    spark, tiny, tmp_path
):
    flipped_labels = {
        name: when(in_fold(*holdout), 1 - col(name)).otherwise(col(name))
        for name, holdout in (("quality", QUALITY_HOLDOUT), ("toxic", TOXICITY_HOLDOUT))
    }
    read_corpus_table(spark, tiny, "labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_df = read_corpus_table(spark, tiny, "documents").select("doc_id", "text")
    texts_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    def collect_scores(query, data_dir) -> Counter:
        return bag(query(spark, data_dir).withColumn("score", F.round("score", 6)))

    runs = [
        (query, data_dir)
        for query in (quality_scores, toxicity_scores)
        for data_dir in (tiny, str(tmp_path))
    ]
    results = run_together(
        spark, [lambda run=run: collect_scores(*run) for run in runs]
    )
    assert results[0] == results[1] and results[2] == results[3]
