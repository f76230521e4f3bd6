"""Tests of splitting chats into token-budgeted windows. All conversations are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from aircast.llm.chat import WindowBudget, format_chats, extract_loss_text
from aircast.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape
from aircast.llm.queries import compute_chat_digests, read_corpus_table
from tests.llm.support import bag, nulls_last, generate_text, sha256, table

SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<\\/s> \\ [REPLY]\n😀 $1 \\"),
    (2, 0, "system", "alone"),
    (3, 0, None, None),
    (3, 1, "tool[TEXT]\n", "[/TEXT]"),
    (3, None, "assistant", "unnumbered"),
    (3, 2, "assistant", "twice"),
    (3, 2, "assistant", "twice"),
    (3, 2, "assistant", ""),
    (3, -4000, "user", "early"),
    (None, 0, "assistant", "no id"),
    (None, 1, "system", "late"),
    (4, 0, "system", "rules"),
    (4, 1, "assistant", generate_text(1, 60_000)),
    *(
        (4, turn, ("user", "assistant")[turn % 2], generate_text(turn, 30))
        for turn in range(2, 2100)
    ),
]


def conversations(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((nulls_last(turn), role or "", text or ""))
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def expected_digests(rows):
    for conv_id, turns in conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def greedy_windows(turns, budget, section_turns):
    """Return (turns, repeated turn count, token count) per window, counting a token per character plus two markers per turn."""

    def count_tokens(selected_turns):
        return sum(len(text) + 2 for _, text in selected_turns)

    system_turns = turns[:1] if turns[0][0] == "system" else []
    start = len(system_turns)
    available_tokens = budget.tokens - 1 - count_tokens(system_turns)
    windows = []
    while start < len(turns) or not windows:
        history_start = max(start - budget.history_turns, len(system_turns))
        stop = start + 1
        while history_start < start and (
            count_tokens(turns[history_start:start]) > budget.history_tokens
            or count_tokens(turns[history_start:stop]) > available_tokens
        ):
            history_start += 1
        while (
            stop < len(turns)
            and stop % section_turns
            and count_tokens(turns[history_start : stop + 1]) <= available_tokens
        ):
            stop += 1
        window_turns = system_turns + turns[history_start:stop]
        windows.append(
            (
                window_turns,
                start - history_start + (len(system_turns) if windows else 0),
                1 + count_tokens(window_turns),
            )
        )
        start = stop
    return windows


@pytest.mark.parametrize(
    "budget, section_turns",
    [
        (WindowBudget(60, 2, 25), 1024),
        (WindowBudget(70, 5, 60), 3),
        (WindowBudget(40, 0, 0), 7),
    ],
)
def test_windows_respect_token_and_history_limits_and_retain_system_turn(
    spark, budget, section_turns
):
    rng, rows = random.Random(1), []
    for conv_id in range(30):
        for turn in range(rng.randint(1, 25)):
            role = (
                "system"
                if turn == 0 and conv_id % 2
                else ("user", "assistant")[turn % 2]
            )
            rows.append(
                (conv_id, turn, role, f"{turn}" + "x" * rng.choice([0, 3, 8, 15, 80]))
            )
    windows_df = format_chats(
        table(spark, rows, SCHEMA), budget, length("text"), section_turns
    )
    actual = defaultdict(list)
    parsed_df = windows_df.withColumns(
        {"shown": parse_turns(col("text")), "loss": extract_loss_text()}
    )
    for row in parsed_df.orderBy("section", "window").collect():
        actual[row.conv_id].append(
            (list(map(tuple, row.shown)), row.repeated_turns, row.n_tokens)
        )
        assert row.over_budget == (row.n_tokens > budget.tokens)
        assert row.loss == "".join(
            text
            for role, text in row.shown[row.repeated_turns :]
            if role == "assistant"
        )
    assert actual == {
        conv_id: greedy_windows(turns, budget, section_turns)
        for conv_id, turns in conversations(rows).items()
    }


def test_turns_and_loss_targets_round_trip_exactly_once(spark, small):
    sample_rows = [
        (row.conv_id + 10, *row[1:])
        for row in read_corpus_table(spark, small, "conversations").collect()
    ]
    digests_df = compute_chat_digests(
        table(spark, EDGE_CASE_TURNS + sample_rows, SCHEMA)
    )
    assert bag(digests_df, *digests_df.columns[:5]) == Counter(
        expected_digests(EDGE_CASE_TURNS + sample_rows)
    )


def test_escape_leaves_no_control_strings_and_is_reversible(spark):
    rng = random.Random(2)
    texts = [
        ("".join(rng.choices([*CONTROL_STRINGS, *"\\\\<[/s>]\n"], k=8)),)
        for _ in range(500)
    ]
    result_df = table(spark, texts, "text string").select(
        "text", escape(col("text")), unescape(escape(col("text")))
    )
    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_empty_input_produces_no_windows(spark):
    assert compute_chat_digests(table(spark, [], SCHEMA)).isEmpty()


def test_grouping_windows_by_section_adds_no_extra_shuffle(spark):
    sections_df = (
        format_chats(table(spark, EDGE_CASE_TURNS, SCHEMA))
        .groupBy("conv_id", "section")
        .agg(F.max("text"))
    )
    assert (
        sections_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
