"""Document quality classifier using attention-based multiple-instance learning on document-level labels.

Every passage of a text is encoded. Gated attention weights the passages and their weighted mean is scored, so a few
informative passages can determine the score of a long document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from aircast.llm.attention import GatedAttention, Weights, forward
from aircast.llm.batches import slice_texts
from aircast.llm.documents import valid_utf8_text
from aircast.llm.labelled import SampleLimits, sample_labelled_documents
from aircast.llm.passages import NUM_FEATURES, extract_passage_features

PASSAGE_BYTES = 512
QUALITY_THRESHOLD = 0.5

_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. It has only a few thousand parameters and is serialised with the scoring tasks."""

    weights: Weights
    passage_bytes: int

    def score(self) -> Column:
        """Return the probability that a row's `text` is high quality, computed from all of its passages.

        The score depends only on the text, so identical texts get identical scores. A null or empty text is scored as
        one empty passage.
        """

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            batches = _extract_feature_bags(texts, self.passage_bytes)
            return pa.array(
                [
                    score
                    for batch in batches
                    for score in forward(self.weights, *batch).score
                ],
                pa.float64(),
            )

        return F.round(predict_quality(valid_utf8_text()), 9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    network: GatedAttention = GatedAttention(),
    passage_bytes: int = PASSAGE_BYTES,
) -> QualityModel:
    """Fit a classifier on the documents in `labels`, which has `doc_id` and a `label` of 1 (high quality) or 0.

    Executors extract passage features from a sample within `limits`, and only those features are collected to the
    driver. See `sample_labelled_documents` for how null, duplicate and conflicting rows are handled. If there are no
    labelled documents, every score is 0.5.
    """

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        batches = (
            np.split(features, np.cumsum(passage_counts)[:-1])
            for features, passage_counts in _extract_feature_bags(texts, passage_bytes)
        )
        return pa.array(
            [bag.tobytes() for bags in batches for bag in bags], pa.binary()
        )

    sample = (
        sample_labelled_documents(docs, labels, limits)
        .select("draw", "label", extract_features("text").alias("bag"))
        .toArrow()
    )
    sort_indices = np.argsort(sample["draw"].to_numpy())
    bags = [
        np.frombuffer(sample["bag"][i].as_buffer(), np.float32).reshape(
            -1, NUM_FEATURES
        )
        for i in sort_indices
    ]
    return QualityModel(
        network.fit(bags, sample["label"].to_numpy()[sort_indices], NUM_FEATURES),
        passage_bytes,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring at least `threshold`, with all columns. Rows are scored independently, without a shuffle."""
    return docs.filter(model.score() >= threshold)


def _extract_feature_bags(
    texts: pa.Array, passage_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        extract_passage_features(texts[row_slice], passage_bytes)
        for row_slice in slice_texts(texts, _SLICE_BYTES)
    )
