"""Format conversations as training windows within a token budget, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from aircast.llm.chat_template import BOS_TOKEN, parse_turns, render_turn, unescape
from aircast.sources.scratch import materialize

SECTION_TURNS = 1024

_BEGIN_TOKENS = 1
_MARKER_TOKENS = 2
_NULL_TURN_SECTION = 2**63 - 1


@dataclass(frozen=True)
class WindowBudget:
    """The token limit of a window, and the maximum turns and tokens of history it may repeat."""

    tokens: int = 1024
    history_turns: int = 4
    history_tokens: int = 256


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Split conversations, given as rows of `conv_id`, `turn`, `role` and `text`, into formatted windows.

    A window contains the conversation's leading system turn, if any, then a limited history, then as many new turns
    as fit. Both boundaries are computed from prefix sums of the token counts. Every turn is new in exactly one window,
    and assistant text is included in the loss only in that window. `token_count` gives each row's token count; by
    default, words and punctuation marks are counted.

    Conversations are grouped into sections of `section_turns` turn numbers, so a very long one is distributed across
    tasks. Each section starts a new window and inherits the system turn and history.

    Returns `conv_id`; `section` and `window`, which order the windows; the conversation's `n_sections`; `text`;
    `n_tokens`; `over_budget`; `repeated_turns`, the number of leading turns repeated from earlier windows; and
    `loss_spans`, each a zero-based `start` and a `length` in code points. Grouping the result by `conv_id` and
    `section` needs no shuffle.

    Turns are never truncated: one that does not fit gets a window without history, flagged `over_budget`. A null text
    or role is treated as empty. Duplicate rows are kept as separate turns. Ties are ordered by role and text, null
    turn numbers sort last, and null ids form one conversation. Empty input returns no rows, and other columns are
    ignored.
    """
    if (
        budget.tokens < 1
        or section_turns < 1
        or min(budget.history_turns, budget.history_tokens) < 0
    ):
        raise ValueError(
            "The budget and the section size must be positive, and the history cannot be negative."
        )
    sections = _group_sections_with_context(
        _assign_sections(turns, token_count, section_turns), budget.history_turns
    )
    return _render_windows(_select_window_spans(sections, budget), budget)


def extract_new_turns() -> Column:
    """Parse a window's formatted text and return the `role` and `text` of the turns that first appear in it."""
    return F.filter(
        parse_turns(col("text")), lambda _, index: index >= col("repeated_turns")
    )


def extract_loss_text() -> Column:
    """Return the unescaped text covered by a window's loss mask."""
    span_texts = transform(
        "loss_spans",
        lambda span: unescape(col("text").substr(span.start + 1, span["length"])),
    )
    return array_join(span_texts, "")


def _assign_sections(
    turns: DataFrame, token_count: Column | None, section_turns: int
) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    text_tokens = (
        regexp_count(text, lit(r"[\p{L}\p{M}\p{N}]+|\S"))
        if token_count is None
        else token_count
    )
    turn_tokens = greatest(text_tokens.cast("long"), lit(0)) + _MARKER_TOKENS
    return turns.select(
        "conv_id",
        coalesce(expr(f"turn div {section_turns}"), lit(_NULL_TURN_SECTION)).alias(
            "section"
        ),
        struct(
            "turn", role.alias("role"), text.alias("text"), turn_tokens.alias("tokens")
        ).alias("turn"),
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("turn")).alias("turns")


def _leading_system_turn() -> Column:
    return F.filter(F.slice("turns", 1, 1), lambda turn: turn.role == "system")


def _group_sections_with_context(
    sectioned_turns: DataFrame, history_turns: int
) -> DataFrame:
    """Return one row per section with its `system` turn and `turns`, the first `carried` of which are history.

    The context from earlier sections is unioned with the turns so that both are grouped in a single shuffle.
    """
    turns_and_contexts = sectioned_turns.unionByName(
        _build_section_contexts(sectioned_turns, history_turns),
        allowMissingColumns=True,
    )
    sections = turns_and_contexts.groupBy("conv_id", "section").agg(
        _collect_sorted_turns(),
        F.first("context", ignorenulls=True).alias("context"),
        coalesce(F.max("n_sections"), lit(1)).alias("n_sections"),
    )
    without_system = F.filter(
        "turns", lambda turn, index: (index > 0) | (turn.role != "system")
    )
    return sections.select(
        "conv_id",
        "section",
        "n_sections",
        col("context").isNotNull().alias("continues"),
        coalesce("context.system", _leading_system_turn()).alias("system"),
        coalesce(concat("context.history", "turns"), without_system).alias("turns"),
        coalesce(array_size("context.history"), lit(0)).alias("carried"),
    )


def _build_section_contexts(
    sectioned_turns: DataFrame, history_turns: int
) -> DataFrame:
    """For multi-section conversations, return the section count and the `context` each later section inherits."""
    keyed_turns = sectioned_turns.withColumn("conversation", struct("conv_id"))
    conversation_flags = keyed_turns.groupBy("conversation").agg(
        (F.min("section") < F.max("section")).alias("is_long")
    )
    # Materialize the keys so Spark knows their size and can broadcast them instead of shuffling all texts for the join.
    multi_section_turns = keyed_turns.join(
        materialize(conversation_flags.filter("is_long")), "conversation", "left_semi"
    )
    sections = multi_section_turns.groupBy("conv_id", "section").agg(
        _collect_sorted_turns()
    )
    boundary_turns = sections.select(
        "conv_id",
        "section",
        _leading_system_turn().alias("system"),
        _take_last(col("turns"), history_turns).alias("tail"),
    )
    conversation_window = Window.partitionBy("conv_id")
    ordered_window = conversation_window.orderBy("section")
    previous_tails = flatten(
        collect_list("tail").over(
            ordered_window.rowsBetween(-max(history_turns, 1), -1)
        )
    )
    section_contexts = boundary_turns.select(
        "conv_id",
        "section",
        F.count("*").over(conversation_window).alias("n_sections"),
        F.first("system").over(ordered_window).alias("system"),
        _take_last(previous_tails, history_turns).alias("history"),
        (row_number().over(ordered_window) > 1).alias("continues"),
    )
    history = F.filter("history", lambda turn: ~array_contains("system", turn))
    context = when(col("continues"), struct("system", history.alias("history")))
    return materialize(
        section_contexts.select(
            "conv_id", "section", "n_sections", context.alias("context")
        )
    )


def _select_window_spans(sections: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window, with its turns in `shows` and the number of them that are repeated."""
    available_tokens = (
        budget.tokens - _BEGIN_TOKENS - coalesce(get("system", 0).tokens, lit(0))
    )

    def tokens_between(first: Column, stop: Column) -> Column:
        return get("sums", stop) - get("sums", first)

    def start_span(start: Column) -> Column:
        valid_history_starts = F.filter(
            sequence(greatest(start - budget.history_turns, lit(0)), start),
            lambda first: (tokens_between(first, start) <= budget.history_tokens)
            & (tokens_between(first, start + 1) <= available_tokens),
        )
        first = coalesce(get(valid_history_starts, 0), start)
        return array(struct(first.alias("first"), start.alias("start")))

    def add_turn(spans: Column, index: Column) -> Column:
        fits = (
            tokens_between(element_at(spans, -1)["first"], index + 1)
            <= available_tokens
        )
        return when(fits, spans).otherwise(concat(spans, start_span(index)))

    remaining_indices = F.filter(
        transform("turns", lambda _, index: index), lambda index: index > col("carried")
    )
    with_spans = sections.withColumn(
        "sums", _prefix_sums(col("turns.tokens"))
    ).withColumn(
        "spans", aggregate(remaining_indices, start_span(col("carried")), add_turn)
    )

    def build_window(span: Column, window_index: Column) -> Column:
        stop = coalesce(get("spans", window_index + 1).start, size("turns"))
        repeated_system = when(
            col("continues") | (window_index > 0), size("system")
        ).otherwise(0)
        return struct(
            window_index.alias("window"),
            concat(
                "system", F.slice("turns", span["first"] + 1, stop - span["first"])
            ).alias("shows"),
            (repeated_system + span.start - span["first"]).alias("repeated_turns"),
            (
                budget.tokens - available_tokens + tokens_between(span["first"], stop)
            ).alias("n_tokens"),
        )

    return with_spans.select(
        "conv_id", "section", "n_sections", inline(transform("spans", build_window))
    )


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    rendered = (
        windows.withColumn(
            "parts", transform("shows", lambda turn: render_turn(turn.role, turn.text))
        )
        .withColumn(
            "strings",
            transform(
                "parts", lambda part: concat(part.opener, part.body, part.closer)
            ),
        )
        .withColumn(
            "offsets", _prefix_sums(transform("strings", lambda string: length(string)))
        )
    )

    def build_loss_span(turn: Column, index: Column) -> Column:
        start = (len(BOS_TOKEN) + turn.offsets + length(turn.parts.opener)).cast("int")
        is_target = (turn.shows.role == "assistant") & (index >= col("repeated_turns"))
        return when(
            is_target,
            struct(start.alias("start"), length(turn.parts.body).alias("length")),
        )

    return rendered.select(
        "conv_id",
        "section",
        "window",
        "n_sections",
        concat(lit(BOS_TOKEN), array_join("strings", "")).alias("text"),
        "n_tokens",
        (col("n_tokens") > budget.tokens).alias("over_budget"),
        "repeated_turns",
        array_compact(
            transform(arrays_zip("shows", "parts", "offsets"), build_loss_span)
        ).alias("loss_spans"),
    )


def _prefix_sums(values: Column) -> Column:
    """Return an array whose element i is the sum of the first i values."""
    zero = array(lit(0).cast("long"))
    return aggregate(
        values, zero, lambda acc, x: concat(acc, array(element_at(acc, -1) + x))
    )


def _take_last(values: Column, count: int) -> Column:
    return reverse(F.slice(reverse(values), 1, count))
