"""A generalised suffix array with longest common prefix (LCP) lengths, built using only DataFrame operations.

The input has one row per symbol. `position` is globally unique and consecutive within a sequence, which covers the
half-open range [`start`, `end`). A suffix runs from its position to the end of its own sequence.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    least,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    when,
    zip_with,
)

from aircast.llm.groups import (
    range_partition_and_sort,
    with_global_row_numbers,
    with_salt,
)
from aircast.sources.scratch import materialize

_END_SENTINEL = -1


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's `position`, its index in sorted order (`slot`), and its `lcp` with the preceding suffix.

    A suffix sorts before longer suffixes that start with it, and equal suffixes sort by position. `symbol` must be a
    non-negative long.
    """
    sorted_suffixes = with_global_row_numbers(
        _rank_by_prefix_doubling(symbols), "slot", "ranks", "position"
    )
    return materialize(_resolve_lcps(_pair_adjacent_suffixes(sorted_suffixes), symbols))


def with_lcp_intervals(entries: DataFrame, n_slots: int) -> DataFrame:
    """Add an `interval` column identifying the range of suffixes that share an entry's first `depth` symbols.

    `entries` are rows of a suffix array of `n_slots` suffixes, each with a `depth`, and must cover their intervals
    completely. An interval starts where the LCP drops below the depth. Its first slot is forward-filled within blocks
    and then across blocks, which limits each window partition to about sqrt(`n_slots`) rows.
    """
    blocked = entries.withColumns(
        {
            "block": expr(f"slot div {math.isqrt(n_slots) + 1}"),
            "opening": when(col("lcp") < col("depth"), col("slot")),
        }
    )
    preceding_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_starts = blocked.groupBy("depth", "block").agg(
        F.max("opening").alias("opening")
    )
    carryover = last_starts.select(
        "depth", "block", F.max("opening").over(preceding_blocks).alias("carried")
    )
    first_slot = coalesce(
        F.max("opening").over(Window.partitionBy("depth", "block").orderBy("slot")),
        "carried",
    )
    filled = blocked.join(carryover, ["depth", "block"]).withColumn(
        "first_slot", first_slot
    )
    return filled.select(
        *entries.columns, struct("depth", "first_slot").alias("interval")
    )


def rank_pairs(df: DataFrame, salt_by: str, min_count: int = 1) -> DataFrame:
    """Replace the `head` and `tail` columns with a single `rank` that preserves the pair's sort order.

    Rows whose pair occurs fewer than `min_count` times are dropped. Pairs are salted by `salt_by` to mitigate skew.
    """
    salted = with_salt(df, salt_by)
    pair_window = Window.partitionBy("head", "tail")
    counts = range_partition_and_sort(
        salted.groupBy("head", "tail", "salt").count(), "head", "tail", then=("salt",)
    )
    ranks = counts.withColumn("rank", monotonically_increasing_id()).withColumns(
        {
            "rank": F.min("rank").over(pair_window),
            "count": F.sum("count").over(pair_window),
        }
    )
    ranked = salted.join(
        ranks.filter(col("count") >= min_count), ["head", "tail", "salt"]
    )
    return ranked.drop("head", "tail", "salt", "count")


def _rank_by_prefix_doubling(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling. `ranks[k]` ranks a suffix by its first 2**k symbols, until it is fully covered.

    Sorting by `ranks` therefore sorts the suffixes. A sequence leaves the loop once the width reaches its length.
    """
    length = col("end") - col("start")
    sequence_window = Window.partitionBy("start").orderBy("position")
    max_length = symbols.agg(F.max(length)).first()[0] or 0
    state = symbols.select(
        "position",
        "start",
        "end",
        col("symbol").alias("rank"),
        array("symbol").alias("ranks"),
    )
    finished, width = [], 1
    while width < max_length:
        tail_rank = lead("rank", width, _END_SENTINEL).over(sequence_window)
        pairs = materialize(
            state.withColumn("tail", tail_rank).withColumnRenamed("rank", "head")
        )
        finished.append(pairs.filter(length <= width))
        extended = when(
            col("end") - col("position") > width, array_append("ranks", col("rank"))
        )
        state = rank_pairs(pairs.filter(length > width), "position").withColumn(
            "ranks", coalesce(extended, "ranks")
        )
        width *= 2
    parts = [part.select("position", "end", "ranks") for part in (*finished, state)]
    return reduce(lambda left, right: left.union(right), parts)


def _pair_adjacent_suffixes(suffixes: DataFrame) -> DataFrame:
    """Join each suffix to its predecessor (`other`) and use their ranks to bound the LCP to [`least`, `most`]."""
    previous = suffixes.select(
        (col("slot") + 1).alias("slot"),
        struct("position", "end", "ranks").alias("before"),
    )
    rank_matches = zip_with(
        "ranks", "before.ranks", lambda rank, prev_rank: rank == prev_rank
    )
    equal_levels = when(col("before").isNull(), 0).otherwise(
        size(F.filter(rank_matches, lambda x: x))
    )
    min_length = least(
        col("end") - col("position"), col("before.end") - col("before.position")
    )
    paired = suffixes.join(previous, "slot", "left").withColumn(
        "unequal_width", F.pow(2, equal_levels).cast("long")
    )
    return paired.select(
        "slot",
        "position",
        "end",
        col("before.position").alias("other"),
        least(shiftright("unequal_width", 1), min_length).alias("least"),
        least(col("unequal_width") - 1, min_length).alias("most"),
    )


def _resolve_lcps(adjacent_pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compare symbols to compute the LCPs that the rank bounds do not determine.

    Adjacent suffixes that remain adjacent after advancing one symbol share the same mismatch position, so only the last
    pair in such a chain is compared. This takes at most O(n log n) comparisons (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    reverse_window = Window.partitionBy("end").orderBy(desc("position"))
    is_unresolved = col("least") < col("most")
    is_chained = is_unresolved & lag("other").over(reverse_window).eqNullSafe(
        col("other") + 1
    )
    pairs = materialize(adjacent_pairs.withColumn("chained", is_chained))

    offsets = explode(sequence("least", col("most") - 1))
    probes = pairs.filter(is_unresolved & ~col("chained")).select(
        "position", "other", offsets.alias("offset")
    )
    for side in ("position", "other"):
        lookup = symbols.select(
            col("position").alias("at"), col("symbol").alias(f"{side}_symbol")
        )
        probes = probes.withColumn("at", col(side) + col("offset")).join(lookup, "at")
    mismatches = probes.filter(col("position_symbol") != col("other_symbol"))
    first_mismatches = mismatches.groupBy("position").agg(
        F.min("offset").alias("mismatch")
    )

    match_end = when(~col("chained"), col("position") + coalesce("mismatch", "most"))
    lcp = last(match_end, ignorenulls=True).over(reverse_window) - col("position")
    return pairs.join(first_mismatches, "position", "left").select(
        "position", "slot", lcp.alias("lcp")
    )
