"""Tests for suffix array construction and line-level deduplication."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from aircast.llm.line_dedup import deduplicate_lines
from aircast.llm.queries import documents_without_repeated_lines
from aircast.llm.suffix_array import build_suffix_array
from aircast.session import run_together
from aircast.sources.inputs import create_small_dataframe
from tests.llm.support import bag, documents, nulls_last, generate_text


def reference_line_dedup(rows, min_lines, min_chars):
    """Deduplicate lines by brute force, checking each run of lines against all runs that start earlier."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        lines = (text or "").split("\n")
        line_numbers = [
            line_number for line_number, line in enumerate(lines) if line.strip()
        ]
        non_blank_lines, duplicate_indices = [
            lines[line_number].strip() for line_number in line_numbers
        ], set()
        for start in range(len(non_blank_lines)):
            runs = [
                tuple(non_blank_lines[start:stop])
                for stop in range(start + 1, len(non_blank_lines) + 1)
            ]
            for run in runs:
                if (
                    run in seen
                    and len(run) >= min_lines
                    and sum(map(len, run)) >= min_chars
                ):
                    duplicate_indices.update(range(start, start + len(run)))
            seen.update(runs)
        removed = {
            n
            for i in duplicate_indices
            for n in range(
                line_numbers[i],
                (
                    line_numbers[i + 1]
                    if i + 1 in duplicate_indices
                    else line_numbers[i] + 1
                ),
            )
        }
        results[doc_id, text] = (
            "\n".join(line for n, line in enumerate(lines) if n not in removed),
            len(lines),
            len(removed),
        )
    return Counter((doc_id, *results[doc_id, text]) for doc_id, text in rows)


def overlapping_documents():
    rng = random.Random(3)
    lines = ["a", " a\r", "bb", "cccc", "dddddddddddd", "", "\t"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 16))))
        for doc_id in range(60)
    ]
    return rows + [
        (60, "\n".join(["x"] * 15)),
        (61, "\n".join(["y", "zz"] * 7)),
        (62, f"a\nbb\n{generate_text(1)}\ncccc\nbb\n"),
        (63, None),
        (64, ""),
        (
            65,
            "\n".join(
                [generate_text(2, 60_000), generate_text(3), generate_text(2, 60_000)]
            ),
        ),
        (66, "only in a repeated row\nand this too"),
        (66, "only in a repeated row\nand this too"),
        (66, "another text of the same id"),
        (None, rows[0][1]),
    ]


def test_suffix_array_order_and_lcp_match_brute_force(spark):
    rng = random.Random(5)
    base = rng.choices(range(3), k=29)
    sequences = [
        [7] * 21,
        base,
        base,
        [*base[:22], 5, *base[23:]],
        base[4:19],
        [0],
        [0, 1] * 9,
    ]
    sequences += [rng.choices(range(2), k=rng.randint(1, 20)) for _ in range(20)]
    rows, suffixes = [], []
    for index, sequence in enumerate(sequences):
        start = 100 * index
        rows += [
            (start + offset, start, start + len(sequence), symbol)
            for offset, symbol in enumerate(sequence)
        ]
        suffixes += [
            (sequence[offset:], start + offset) for offset in range(len(sequence))
        ]
    suffixes.sort()
    expected = [
        (
            position,
            rank,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, position) in enumerate(suffixes)
    ]
    symbols_df = create_small_dataframe(
        spark, rows, "position long, start long, end long, symbol long"
    )
    assert bag(build_suffix_array(symbols_df)) == Counter(expected)


def test_removes_only_later_duplicate_runs_that_meet_thresholds(spark):
    rows = overlapping_documents()
    docs_df = documents(spark, rows)

    def assert_matches_reference(min_lines, min_chars):
        result_df = deduplicate_lines(docs_df, min_lines, min_chars)
        assert bag(
            result_df, "doc_id", "text", "n_lines", "removed_lines"
        ) == reference_line_dedup(rows, min_lines, min_chars)

    run_together(
        spark,
        [
            lambda thresholds=thresholds: assert_matches_reference(*thresholds)
            for thresholds in [(1, 1), (1, 12), (4, 1), (2, 20)]
        ],
    )


def test_reports_duplicate_passage_as_one_maximal_run_and_keeps_short_lines(spark):
    passage = f"Title\n{generate_text(1)}\n\n{generate_text(2)}\nThe end"
    rows = [
        (2, f"{generate_text(3)}\n{passage}\n{generate_text(4)}"),
        (1, passage),
        (3, f"Title\n{generate_text(5)}\nThe end"),
    ]
    result = deduplicate_lines(documents(spark, rows)).collect()
    assert {row.doc_id: list(map(tuple, row.removed_runs)) for row in result} == {
        1: [],
        2: [(1, 5)],
        3: [],
    }


def test_production_settings_keep_only_first_occurrence_of_short_footer(
    spark, tmp_path
):
    # The footers are synthetic test data.
    footers = [
        "Subscribe to our newsletter for more stories like this.",
        "Back to top",
        "*",
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id)}\n{footers[doc_id % 3]}")
        for doc_id in range(12)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = rows[:3] + [(doc_id, generate_text(doc_id)) for doc_id in range(3, 12)]
    assert bag(
        documents_without_repeated_lines(spark, str(tmp_path)), "doc_id", "text"
    ) == Counter(expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        deduplicate_lines(documents(spark, []), min_lines=0)
