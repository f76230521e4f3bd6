"""Tests for noisy-channel deobfuscation and the toxicity classifier. All insults and obfuscations are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from aircast.llm.batches import SLICE_BYTES
from aircast.llm.char_model import ORDER, count_ngrams, surprise, surprises
from aircast.llm.deobfuscation import Deobfuscator, build_lattice
from aircast.llm.queries import toxicity_scores
from aircast.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.llm.support import (
    bag,
    documents,
    holdout_positive_rates,
    edge_case_documents,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["idiot", "stupid", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "I D I O T!!": "idiot!!",
    "i.d.i.o.t.": "idiot.",
    "id io t": "idiot",
    "idiooooot,": "idiot,",
    "stuupid": "stupid",
    "5 7 u p ! d": "stupid",
    "st*pid": "stupid",
    "stu\N{ZERO WIDTH SPACE}pid": "stupid",
    "w000rthle$$": "worthless",
    "worthlesssss": "worthless",
}


def generate_toxic_text(seed, insult):
    return f"{generate_text(seed, 40)} {insult} {generate_text(seed + 1000, 40)} {insult} {generate_text(seed + 2000, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 90) if n % 4 else generate_toxic_text(n, INSULTS[n % 3]))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (9000, 0),
        (9001, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        documents(spark, rows + edge_case_documents()),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_character_model_counts_ngrams_of_all_words(spark):
    texts = ["The cat, the hat.", "thé 42 cats\n", "", None, "a" * 9]
    words = [
        f" {word} "
        for text in texts
        for word in re.findall(r"[^\W\d]+", (text or "").lower())
    ]
    expected_counts = Counter(
        w[max(i - n, 0) : i]
        for w in words
        for i in range(2, len(w) + 1)
        for n in range(min(i, 5) + 1)
    )
    counts = count_ngrams(documents(spark, list(enumerate(texts))))
    for context, character in [
        (" ", "t"),
        (" th", "e"),
        (" th", "é"),
        (" cat", " "),
        ("aaaa", "a"),
        ("xy", "z"),
    ]:
        probability = 0.001
        for start in range(len(context), -1, -1):
            probability = (
                expected_counts[context[start:] + character] + 4 * probability
            ) / (expected_counts[context[start:]] + 4)
        assert surprise(counts, context, character) == pytest.approx(
            -math.log(probability)
        )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    plain_texts = [
        "",
        "\n",
        "the 1990 of 4 and 5!",
        "to in, of.",
        generate_text(5000, 2000),
    ]
    texts = (
        [f"the {obfuscated} with" for obfuscated in OBFUSCATED_INSULTS]
        + list(OBFUSCATED_INSULTS)
        + plain_texts
    )
    expected = (
        [f"the {word} with" for word in OBFUSCATED_INSULTS.values()]
        + list(OBFUSCATED_INSULTS.values())
        + plain_texts
    )
    assert (
        Deobfuscator(model.counts.value).restore(pa.array(texts)).to_pylist()
        == expected
    )


def test_joins_and_detects_insults_split_into_fragments_of_any_length(spark, model):
    splits = {
        f"{word[:index]} {word[index:]}": word
        for word in INSULTS
        for index in range(1, len(word))
    }
    splits |= {
        f"stu{separator}pid": "stupid"
        for separator in ["\t", "\n", "\r\n", "  ", "-\n"]
    }
    splits |= {
        "wor thl ess": "worthless",
        "worth 1ess": "worthless",
        "5tu p1d": "stupid",
        "i\td\ti\to\tt": "idiot",
    }
    restored = Deobfuscator(model.counts.value).restore(
        pa.array([f"the {split} with" for split in splits])
    )
    assert restored.to_pylist() == [f"the {word} with" for word in splits.values()]
    assert drop_toxic(
        documents(
            spark,
            [(n, generate_toxic_text(n, split)) for n, split in enumerate(splits)],
        ),
        model,
    ).isEmpty()


def test_does_not_join_complete_words_or_fragments_across_texts(model):
    for texts in [
        ["the stu", "pid", "stupid idiot", "the\tidiot\nwith", "to\nin"],
        [""],
        ["stu"],
    ]:
        assert (
            Deobfuscator(model.counts.value).restore(pa.array(texts)).to_pylist()
            == texts
        )


def test_vectorized_surprisal_matches_scalar(model):
    ngrams = [" s", " st", " stu ", "stupi", "upid ", "xyzé文"]
    code_points = np.array(
        [list(map(ord, ngram.rjust(ORDER, "\0"))) for ngram in ngrams], np.uint32
    )
    expected = [surprise(model.counts.value, ngram[:-1], ngram[-1]) for ngram in ngrams]
    assert surprises(model.counts.value, code_points) == pytest.approx(expected)


def test_viterbi_finds_minimum_cost_path(model):
    deobfuscator = Deobfuscator(model.counts.value)
    rng = random.Random(1)
    for _ in range(100):
        lattice = build_lattice("".join(rng.choices("idiotss10$!.* ", k=7)))
        costs = {}
        for path in product(*lattice):
            text = "".join(candidate for candidate, _ in path)
            cost = sum(cost for _, cost in path) + deobfuscator.read(" ", f"{text} ")[0]
            costs[text] = min(cost, costs.get(text, math.inf))
        cost, text = deobfuscator.viterbi(lattice)
        assert cost == pytest.approx(costs[text]) and cost == pytest.approx(
            min(costs.values())
        )


def test_drops_obfuscated_insults_and_keeps_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        (n, generate_text(3000 + n)) for n in range(100)
    ] + edge_case_documents()
    toxic_rows = [
        (500 + n, generate_toxic_text(4000 + n, obfuscated))
        for n, obfuscated in enumerate(OBFUSCATED_INSULTS)
    ]
    toxic_rows.append(
        (
            600,
            f"{generate_text(7, 30_000)} {generate_toxic_text(8, '1d10t stuuupid')} {generate_toxic_text(9, 'idiot stupid')}",
        )
    )
    docs_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and bag(
        filtered_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_scores_stay_aligned_with_rows_across_batch_slices(spark, model):
    passage = f"{generate_text(11, 1000)} "
    long_text = passage * (SLICE_BYTES // len(passage) // 2)
    rows = [
        (n, generate_toxic_text(n, "1d10t") if n % 2 else long_text) for n in range(10)
    ]
    assert bag(drop_toxic(documents(spark, rows).coalesce(1), model), "doc_id") == {
        (n,): 1 for n in range(0, 10, 2)
    }


@pytest.mark.parametrize("labels", [[], [(9004, 0)]])
def test_model_trained_without_toxic_examples_drops_nothing(spark, labels):
    trivial_model = fit_toxicity_model(
        documents(spark, edge_case_documents() if labels else []),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert drop_toxic(documents(spark, []), trivial_model).isEmpty()
    assert bag(
        documents(spark, edge_case_documents()).select(trivial_model.score())
    ) == {(0.0,): len(edge_case_documents())}


def test_holdout_accuracy(spark, small):
    rates = holdout_positive_rates(spark, toxicity_scores(spark, small), small, "toxic")
    assert rates[1] > 0.8 and rates[0] < 0.03


def test_viterbi_prunes_only_paths_at_or_above_cost_bound(model):
    deobfuscator = Deobfuscator(model.counts.value)
    rng = random.Random(2)
    for _ in range(100):
        lattice = build_lattice("".join(rng.choices("idiotss10$!.* ", k=9)))
        cost, _ = deobfuscator.viterbi(lattice)
        assert deobfuscator.viterbi(lattice, below=cost + 1e-9)[0] == cost
        assert deobfuscator.viterbi(lattice, below=cost) == (math.inf, None)
