"""Tests for the attention-based quality classifier and training data sampling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, lit

from aircast.llm.attention import GatedAttention, forward, compute_gradients
from aircast.llm.labelled import SampleLimits, sample_labelled_documents
from aircast.llm.passages import extract_passage_features
from aircast.llm.quality import drop_low_quality, fit_quality_model
from aircast.llm.queries import quality_scores
from tests.llm.support import (
    bag,
    documents,
    holdout_positive_rates,
    edge_case_documents,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed, num_words):
    """Generate synthetic clean text followed by a low-quality passage."""
    return f"{generate_text(seed, num_words)} {generate_text(seed + 1, 90).replace(' ', '### ')}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    passage_counts = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in GatedAttention(4, 3).initial_weights(5).items()
    }

    def compute_loss(name, perturbation):
        score = forward(
            weights | {name: weights[name] + perturbation}, features, passage_counts
        ).score
        return -np.mean(np.log(np.where(labels, score, 1 - score)))

    for name, gradient in compute_gradients(
        weights, features, passage_counts, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-5)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for _, text in edge_case_documents()]
    batch_features, passage_counts = extract_passage_features(pa.array(texts), 512)
    assert passage_counts.tolist() == [
        max(-(-len(text.encode()) // 512), 1) for text in texts
    ]
    np.testing.assert_array_equal(
        batch_features,
        np.vstack(
            [extract_passage_features(pa.array([text]), 512)[0] for text in texts]
        ),
    )


def test_attention_detects_low_quality_passage_at_end_of_long_text(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 100 + 3 * n)
                if n % 2
                else generate_low_quality_text(n, 3 * n)
            ),
        )
        for n in range(300)
    ] + edge_case_documents()
    docs_df = documents(spark, rows)
    model = fit_quality_model(
        docs_df, table(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    )
    output = forward(
        model.weights,
        *extract_passage_features(
            pa.array([generate_low_quality_text(999, 5000)]), model.passage_bytes
        ),
    )
    assert output.score[0] < 0.5 and output.attention[-2:].sum() > 0.5

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {n for (n,) in bag(filtered_df, "doc_id") if n in range(300)} == set(
        range(1, 300, 2)
    )
    scores = bag(docs_df.select(coalesce("text", lit("")), model.score()))
    assert len(scores) == len({text or "" for _, text in rows}) and all(
        0 <= score <= 1 for _, score in scores
    )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark,
        [(n, "x" * 10) for n in range(50)]
        + [(1, "x" * 10), (50, "y" * 1000), (None, "z")],
    )
    labels_df = table(
        spark,
        [(n, 1) for n in range(1, 51)]
        + [(0, None), (2, 0), (3, 1), (None, 1), (99, 0)],
        LABELS_SCHEMA,
    )
    assert sample_labelled_documents(docs_df, labels_df, SampleLimits()).count() == 49
    assert (
        sample_labelled_documents(
            docs_df, labels_df, SampleLimits(text_bytes=105)
        ).count()
        == 10
    )
    sampled_rows = bag(
        sample_labelled_documents(docs_df, labels_df, SampleLimits(documents=7))
    )
    assert sampled_rows.total() == 7 and sampled_rows == bag(
        sample_labelled_documents(
            docs_df.repartition(5), labels_df, SampleLimits(documents=7)
        )
    )


def test_model_trained_without_labels_drops_nothing(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert drop_low_quality(documents(spark, []), model).isEmpty()
    assert bag(documents(spark, edge_case_documents()).select(model.score())) == {
        (0.5,): len(edge_case_documents())
    }


def test_holdout_accuracy(spark, small):
    rates = holdout_positive_rates(
        spark, quality_scores(spark, small), small, "quality"
    )
    assert rates[1] > 0.97 and rates[0] < 0.1
