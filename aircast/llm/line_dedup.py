"""Deduplicate repeated runs of lines with a suffix array, using only DataFrame operations.

1. Identical lines get the same line ID. A repeated run cannot contain a unique line, so each document is split into
   contiguous segments of repeated lines, which form the input sequences.
2. Prefix doubling sorts the suffixes of all sequences and computes their longest common prefixes (LCP).
3. An LCP interval contains all occurrences of one run. The earliest is kept, and the others are duplicates.
4. Overlapping or adjacent duplicates are merged into maximal runs and removed from the text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from aircast.llm.bloom import BloomFilter
from aircast.llm.documents import document_key, text_or_empty
from aircast.llm.groups import range_partition_and_sort, with_group_aggregates
from aircast.llm.suffix_array import with_lcp_intervals, rank_pairs, build_suffix_array
from aircast.sources.scratch import materialize, staged

MIN_CHARS = 100


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return one row per input row with `doc_id`, the remaining `text`, `n_lines`, `removed_lines` and `removed_runs`.

    A line is removed if it is in a run of at least `min_lines` lines and `min_chars` characters that also starts
    earlier, either in a document with a smaller id or in the same document. A short line shared by many texts is
    therefore kept unless the surrounding lines also repeat. `removed_runs` lists the zero-based `first_line` and
    `last_line` of each removed run.

    Lines are trimmed before comparison. Blank lines neither count towards nor interrupt a run, and are removed only
    from between removed lines. Null text is returned as an empty string, and texts are never truncated. Null ids sort
    last, and different texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. Empty input returns no rows, and other columns are ignored.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A run must have at least one line and one character.")
    lines = _find_repeated_lines(docs, min_lines, min_chars)
    return _remove_runs(docs, _merge_maximal_runs(lines, _find_duplicate_runs(lines)))


def _find_repeated_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the lines that occur more than once, encoded as suffix array symbols. Positions follow corpus order."""
    split_docs = docs.select(
        document_key().alias("key"), split(text_or_empty(), "\n").alias("lines")
    )
    trimmed_lines = transform(
        "lines",
        lambda text, line_number: struct(
            line_number.alias("line"), btrim(text, lit(" \t\v\f\r")).alias("text")
        ),
    )
    non_blank_lines = split_docs.select(
        "key",
        posexplode(F.filter(trimmed_lines, lambda line: line.text != "")).alias(
            "index", "filled"
        ),
    )
    hashed_lines = non_blank_lines.select(
        "key",
        "index",
        "filled.line",
        length("filled.text").alias("chars"),
        xxhash64("filled.text").alias("head"),
        xxhash64(lit(1), "filled.text").alias("tail"),
    )
    with staged(hashed_lines) as staged_lines:
        repeated_lines = (
            rank_pairs(staged_lines, "key", min_count=2)
            .withColumnRenamed("rank", "symbol")
            .distinct()
        )
        sorted_lines = range_partition_and_sort(repeated_lines, "key", then=("index",))
        sorted_lines = sorted_lines.withColumn(
            "position", monotonically_increasing_id()
        )
        segmented_lines = sorted_lines.withColumn(
            "stretch", col("index") - col("position")
        )
        return materialize(_with_lcp_depths(segmented_lines, min_lines, min_chars))


def _with_lcp_depths(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Add the bounds of each line's segment (`stretch`) and the `depths` at which its LCP intervals are needed.

    A maximal run is the union of its sub-runs that would be too short without their first or their last line. There
    are at most two of those per line on average, whereas the total number of runs is quadratic for periodic text.
    """
    segment_window = Window.partitionBy("key", "stretch")
    ordered_window = segment_window.orderBy("position")
    with_segment_stats = lines.withColumns(
        {
            "start": F.min("position").over(segment_window),
            "end": F.max("position").over(segment_window) + 1,
            "chars_before": F.sum("chars").over(ordered_window) - col("chars"),
            "chars_in_all": F.sum("chars").over(segment_window),
        }
    )
    remaining_lines = col("end") - col("position")
    is_long_enough = (remaining_lines >= min_lines) & (
        col("chars_in_all") - col("chars_before") >= min_chars
    )
    lines_to_min_chars = count("*").over(
        segment_window.orderBy("chars_before").rangeBetween(0, min_chars - 1)
    )
    with_min_depth = with_segment_stats.withColumn(
        "shortest", when(is_long_enough, greatest(lines_to_min_chars, lit(min_lines)))
    )
    max_depth = greatest(
        "shortest", coalesce(lead("shortest").over(ordered_window), remaining_lines)
    )
    depths = sequence("shortest", max_depth)
    return with_min_depth.select(
        "key", "line", "position", "start", "end", "symbol", depths.alias("depths")
    )


def _find_duplicate_runs(lines: DataFrame) -> DataFrame:
    """Return the start `position` and exclusive end (`stops`) of runs that duplicate an earlier run."""
    suffixes = build_suffix_array(lines)
    suffix_depths = suffixes.join(
        lines.select("position", explode("depths").alias("depth")), "position"
    )
    occurrences = materialize(
        with_lcp_intervals(suffix_depths, suffixes.count()).select(
            "position", "interval"
        )
    )
    with_earliest = with_group_aggregates(
        occurrences, "interval", "position", earliest=(F.min, "position")
    )
    duplicates = with_earliest.filter(col("position") > col("earliest"))
    return duplicates.groupBy("position").agg(
        F.max(col("position") + col("interval.depth")).alias("stops")
    )


def _merge_maximal_runs(lines: DataFrame, duplicate_runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate runs and return `removed_runs` for each affected document."""
    doc_window = Window.partitionBy("key").orderBy("position")
    with_run_ends = lines.join(duplicate_runs, "position", "left").withColumn(
        "stops", F.max("stops").over(doc_window)
    )
    duplicate_lines = with_run_ends.filter(col("position") < col("stops"))
    with_run_ids = duplicate_lines.withColumn(
        "run", col("position") - row_number().over(doc_window)
    )
    bounds = struct(F.min("line").alias("first_line"), F.max("line").alias("last_line"))
    runs = with_run_ids.groupBy("key", "start", "run").agg(bounds.alias("bounds"))
    return materialize(
        runs.groupBy("key").agg(
            sort_array(collect_list("bounds")).alias("removed_runs")
        )
    )


def _remove_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Rebuild each text without its removed runs. A Bloom filter lets unaffected documents skip the shuffle."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    candidates, unaffected = BloomFilter.of(runs, xxhash64("key")).split(
        texts, xxhash64("key")
    )
    with_runs = candidates.join(runs, "key", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    split_docs = with_runs.withColumns(
        {
            "lines": split("text", "\n"),
            "removed_runs": coalesce("removed_runs", array()),
        }
    )
    removed_indices = flatten(
        transform("removed_runs", lambda run: sequence(run.first_line, run.last_line))
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    return split_docs.withColumn("removed", removed_indices).select(
        "key.doc_id",
        array_join(
            transform(kept_indices, lambda index: get("lines", index)), "\n"
        ).alias("text"),
        size("lines").alias("n_lines"),
        size("removed").alias("removed_lines"),
        "removed_runs",
    )
