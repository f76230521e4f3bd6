"""A toxicity classifier that is robust to leetspeak, inserted spaces and repeated characters.

Each text is first deobfuscated by Viterbi decoding with a character n-gram model of the whole corpus. It is then
scored using cues (features associated with toxic documents) learned from the labels. There is no built-in word list.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    get,
    lower,
    split,
    struct,
    transform,
    xxhash64,
)

from aircast.llm.batches import slice_texts
from aircast.llm.char_model import count_ngrams
from aircast.llm.cues import CueModel, fit_cue_model
from aircast.llm.deobfuscation import Deobfuscator
from aircast.llm.documents import valid_utf8_text
from aircast.llm.labelled import SampleLimits, sample_labelled_documents
from aircast.sources.scratch import staged

TOXICITY_THRESHOLD = 0.3

_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast character n-gram counts and a classifier for deobfuscated text."""

    counts: Broadcast
    classifier: CueModel

    def score(self) -> Column:
        """Return the probability that a row's `text` is toxic, based only on its full text.

        Null or empty text scores the classifier's base rate. Identical texts get identical scores.
        """

        @arrow_udf("double")
        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                pa.array,
                self.classifier.scores(_deobfuscate_batches(batches, self.counts)),
            )

        return score_toxicity(valid_utf8_text())


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit the character model on all documents, and the classifier on a labelled sample capped by `limits`.

    `labels` maps `doc_id` to a `label` of 1 (toxic) or 0. See `sample_labelled_documents` for how null, duplicate and
    conflicting rows are handled. If there are no toxic examples, including when the input is empty, every score is 0.
    """
    ngram_counts = docs.sparkSession.sparkContext.broadcast(count_ngrams(docs))
    sample = _drop_minhash_duplicates(sample_labelled_documents(docs, labels, limits))
    with staged(sample.withColumn("text", deobfuscate_text(ngram_counts))) as examples:
        return ToxicityModel(ngram_counts, fit_cue_model(examples))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring below `threshold`, with all their columns. Rows are scored independently, with no shuffle."""
    return docs.filter(model.score() < threshold)


def deobfuscate_text(ngram_counts: Broadcast) -> Column:
    """Lowercase the `text` column and restore obfuscated words using the character model's `ngram_counts`."""

    @arrow_udf("string")
    def deobfuscate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _deobfuscate_batches(batches, ngram_counts)

    return deobfuscate(valid_utf8_text())


def _deobfuscate_batches(
    batches: Iterator[pa.Array], ngram_counts: Broadcast
) -> Iterator[pa.Array]:
    """Yield deobfuscated texts in order, one slice at a time, to avoid holding a second copy of the batch."""
    deobfuscator = Deobfuscator(ngram_counts.value)
    for texts in batches:
        for row_slice in slice_texts(texts):
            yield deobfuscator.restore(texts[row_slice])
            # Arrow's memory pool retains freed memory, making it unavailable to NumPy and the executor JVM.
            pa.default_memory_pool().release_unused()


def _drop_minhash_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash. Otherwise every word of a heavily duplicated toxic text would become a cue."""

    def hash_shingle(_: Column, start: Column) -> Column:
        return xxhash64(
            *(get("words", start + offset) for offset in range(_SHINGLE_WORDS))
        )

    tokenized = sample.withColumn("words", split(lower("text"), r"\s+"))
    by_minhash = tokenized.groupBy("label", array_min(transform("words", hash_shingle)))
    return by_minhash.agg(F.min(struct("draw", "text")).alias("example")).select(
        "label", "example.*"
    )
