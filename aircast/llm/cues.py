"""A binary classifier for lowercase texts based on cues: words and word stems associated with the positive label.

A cue's activation in a text measures how much better its count fits its rate in positive texts than its rate in
negative texts. The positive rate may apply to the whole text or to a single passage, so a local burst of cues is not
diluted in a long text. An active cue makes the text positive with a learned probability, and cues are combined with a
noisy-OR.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log, when
from pyspark.sql.pandas.types import from_arrow_type

from aircast.llm.batches import slice_texts
from aircast.llm.char_model import replace_non_letters
from aircast.sources.scratch import staged

STEM_LENGTHS = range(3, 8)

# Log-likelihood ratios in nats: the minimum to select a stem as a cue, and the value at which activation is 0.5.
_MIN_EVIDENCE = 7.0
_ALARM_EVIDENCE = 6.0
# Added to a cue's count in negative texts, which may be zero.
_SMOOTHING_COUNT = 0.05
_PASSAGE_WORDS = 500
_EM_STEPS = 15
_COUNT_SLICE_BYTES = 2**20

_STEM_AGGREGATIONS = {
    "forms": ("forms", "sum"),
    "uses": ("uses", "sum"),
    "texts": ("text", "count"),
    "words_around": ("words", "sum"),
}
_CUE_COUNTS_TYPE = pa.struct(
    {"words": pa.int64(), "cues": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class CueModel:
    """A noisy-OR classifier over cues.

    `marked_rates` and `other_rates` are each cue's per-word rates in positive and negative texts, `chances` are the
    cues' noisy-OR probabilities, and `base_rate` is the score of a text with no cues.
    """

    cues: list[str]
    marked_rates: np.ndarray
    other_rates: np.ndarray
    chances: np.ndarray
    base_rate: float = 0.0

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """For each batch, yield the probability that each text has label 1."""
        for cue_counts in _count_cues_in_batches(batches, self.cues):
            text_indices, cue_indices, activations = self.alarms(cue_counts)
            yield _noisy_or(
                self.base_rate,
                text_indices,
                activations * self.chances[cue_indices],
                len(cue_counts),
            )

    def alarms(
        self, cue_counts: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, cue index and activation of each cue in each text.

        Counts are assumed to follow a geometric distribution.
        """
        text_indices = cue_counts.field("cues").value_parent_indices().to_numpy()
        cue_indices, counts = (
            cue_counts.field(name).flatten().to_numpy() for name in ("cues", "counts")
        )
        word_counts = cue_counts.field("words").to_numpy()[text_indices]
        negative_mean = word_counts * self.other_rates[cue_indices]
        positive_mean = (
            negative_mean
            + np.array([word_counts, np.minimum(word_counts, _PASSAGE_WORDS)])
            * self.marked_rates[cue_indices]
        )
        evidence = (
            counts * np.log(positive_mean / negative_mean)
            - (counts + 1) * np.log((1 + positive_mean) / (1 + negative_mean))
        ).max(axis=0)
        return (
            text_indices,
            cue_indices,
            0.5 + 0.5 * np.tanh((evidence - _ALARM_EVIDENCE) / 2),
        )


def fit_cue_model(examples: DataFrame) -> CueModel:
    """Fit a model on a bounded DataFrame of `draw`, `label` and `text`. Stems are counted on the executors."""
    model = _select_cue_stems(examples)

    @arrow_udf(from_arrow_type(_CUE_COUNTS_TYPE))
    def count_cues_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _count_cues_in_batches(batches, model.cues)

    table = (
        examples.select("draw", "label", count_cues_udf("text").alias("seen"))
        .toArrow()
        .sort_by("draw")
    )
    return _fit_cue_probabilities(
        model, table["seen"].combine_chunks(), table["label"].to_numpy()
    )


def _tokenize_and_stem(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each token's text index and vocabulary index, and one array of vocabulary stems per stem type.

    The stems are a word's prefixes, plus the whole word followed by a space. Consecutive repeats of a word add no
    evidence and are skipped.
    """
    tokens = pc.ascii_split_whitespace(replace_non_letters(texts))
    encoded = tokens.flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    lengths = pc.utf8_length(vocabulary).to_numpy()
    keep_mask = (lengths[word_indices] > 0) & (word_indices != np.roll(word_indices, 1))
    stems = [
        pc.if_else(lengths >= size, pc.utf8_slice_codeunits(vocabulary, 0, size), None)
        for size in STEM_LENGTHS
    ]
    stems.append(pc.binary_join_element_wise(vocabulary, "", " "))
    return (
        tokens.value_parent_indices().to_numpy()[keep_mask],
        word_indices[keep_mask],
        stems,
    )


def _compute_stem_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per stem and label: distinct forms per text, occurrences, texts, and words in those texts.

    The empty stem matches every word.
    """
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], _COUNT_SLICE_BYTES)
    ):
        text_indices, word_indices, stems = _tokenize_and_stem(examples["text"])
        term_counts = _aggregate(
            pa.table({"text": text_indices, "word": word_indices}),
            ["text", "word"],
            uses=("word", "count"),
        )
        for stem_array in [*stems, pa.repeat("", len(stems[0]))]:
            with_stem = term_counts.append_column(
                "stem", stem_array.take(term_counts["word"])
            ).drop_null()
            stem_counts = _aggregate(
                with_stem,
                ["text", "stem"],
                forms=("word", "count"),
                uses=("uses", "sum"),
            )
            with_label = stem_counts.append_column(
                "label", examples["label"].take(stem_counts["text"])
            )
            with_word_count = with_label.append_column(
                "words", pa.array(np.bincount(text_indices)).take(stem_counts["text"])
            )
            yield from _aggregate(
                with_word_count, ["stem", "label"], **_STEM_AGGREGATIONS
            ).to_batches()


def _aggregate(
    table: pa.Table, keys: list[str], **aggregations: tuple[str, str]
) -> pa.Table:
    return (
        table.group_by(keys, use_threads=False)
        .aggregate(list(aggregations.values()))
        .rename_columns([*keys, *aggregations])
    )


def _select_cue_stems(examples: DataFrame) -> CueModel:
    """Select stems whose forms are strongly overrepresented in positive texts, given those texts' share of words."""
    partial_stats = examples.mapInArrow(
        _compute_stem_stats,
        ", ".join(
            ["stem string, label int", *(f"{n} long" for n in _STEM_AGGREGATIONS)]
        ),
    )
    sums_by_label = [
        F.sum(when(col("label") == label, col(name)).otherwise(0)).alias(
            f"{name}_{label}"
        )
        for name in _STEM_AGGREGATIONS
        for label in (0, 1)
    ]
    with staged(
        partial_stats.groupBy("stem").agg(*sums_by_label).where(col("texts_1") > 1)
    ) as stem_stats:
        corpus_totals = stem_stats.where(col("stem") == "").first()
        if not (corpus_totals and corpus_totals.uses_0):
            return CueModel([], *np.empty((3, 0)))
        expected_share = corpus_totals.uses_1 / (
            corpus_totals.uses_0 + corpus_totals.uses_1
        )
        positive_forms = col("forms_1")
        negative_forms = col("forms_0")
        positive_share = (positive_forms + expected_share) / (
            positive_forms + negative_forms + 1
        )
        evidence = positive_forms * log(
            positive_share / expected_share
        ) + negative_forms * log((1 - positive_share) / (1 - expected_share))
        rates = (
            col("uses_1") / col("words_around_1"),
            (col("uses_0") + _SMOOTHING_COUNT) / corpus_totals.uses_0,
        )
        selected_stems = stem_stats.where(
            (positive_share > (1 + expected_share) / 2) & (evidence >= _MIN_EVIDENCE)
        )
        stems, *param_columns = (
            selected_stems.select("stem", *rates, positive_share)
            .toArrow()
            .sort_by("stem")
            .columns
        )
    return CueModel(stems.to_pylist(), *(column.to_numpy() for column in param_columns))


def _count_cues_in_batches(
    batches: Iterator[pa.Array], cues: Sequence[str]
) -> Iterator[pa.StructArray]:
    """For each batch, yield each text's word count and per-cue counts."""
    cue_array = pa.array(cues, pa.string())
    for texts in batches:
        chunks = [
            _count_cues(texts[row_slice], cue_array) for row_slice in slice_texts(texts)
        ]
        yield pa.chunked_array(chunks, _CUE_COUNTS_TYPE).combine_chunks()


def _count_cues(texts: pa.Array, cues: pa.Array) -> pa.StructArray:
    text_indices, word_indices, stems = _tokenize_and_stem(texts)
    cues_by_word = np.column_stack(
        [pc.index_in(stem_array, cues).fill_null(-1) for stem_array in stems]
    )
    matched_tokens = np.flatnonzero((cues_by_word >= 0).any(axis=1)[word_indices])
    cue_indices = cues_by_word[word_indices[matched_tokens]]
    stride = max(len(cues), 1)
    pair_keys, counts = np.unique(
        (text_indices[matched_tokens, None] * stride + cue_indices)[cue_indices >= 0],
        return_counts=True,
    )
    offsets = np.searchsorted(pair_keys, np.arange(len(texts) + 1) * stride)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (pair_keys % stride, counts)
    ]
    return pa.StructArray.from_arrays(
        [np.bincount(text_indices, minlength=len(texts)), *list_arrays],
        fields=list(_CUE_COUNTS_TYPE),
    )


def _noisy_or(
    base_rate: float,
    text_indices: np.ndarray,
    probabilities: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    return np.abs(
        np.expm1(
            math.log1p(-base_rate)
            + np.bincount(text_indices, np.log1p(-probabilities), num_texts)
        )
    )


def _fit_cue_probabilities(
    model: CueModel, cue_counts: pa.StructArray, labels: np.ndarray
) -> CueModel:
    """Fit the noisy-OR probabilities and the base rate by expectation maximisation.

    Each step distributes responsibility for every positive example among its cues, then re-estimates the parameters.
    Each cue gets a pseudo-count of one false positive, so a rare cue that only co-occurs with others shrinks to zero.
    """
    text_indices, cue_indices, activations = model.alarms(cue_counts)
    cue_probs = model.chances
    base_rate = labels.sum() / (len(labels) + 1)
    for _ in range(_EM_STEPS if labels.any() else 0):
        trigger_probs = activations * cue_probs[cue_indices]
        posterior_scale = labels / _noisy_or(
            base_rate, text_indices, trigger_probs, len(labels)
        )
        responsibilities = trigger_probs * posterior_scale[text_indices]
        expected_activations = responsibilities + (1 - responsibilities) * (
            activations - trigger_probs
        ) / (1 - trigger_probs)
        cue_probs = np.bincount(cue_indices, responsibilities, len(cue_probs)) / (
            np.bincount(cue_indices, expected_activations, len(cue_probs)) + 1
        )
        base_rate = base_rate * posterior_scale.sum() / (len(labels) + 1)
    return replace(model, chances=cue_probs, base_rate=float(base_rate))
