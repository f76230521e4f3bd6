"""Sample labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from aircast.llm.documents import document_key, valid_utf8_text, text_or_empty
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text in a training sample. These limits do not apply to scoring."""

    documents: int = 10_000
    text_bytes: int = 2**25


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold_index`. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % num_folds == fold_index, lit(False)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return full texts with their `label` and a pseudo-random `draw`, sampled in `draw` order within `limits`.

    `labels` has `doc_id` and a `label` of 0 or 1. Null labels and ids are skipped, as are ids with conflicting labels.
    Duplicate rows count once. The sample does not depend on partitioning.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("label").cast("int")).alias("label"))
        .filter("label IN (0, 1)")
    )
    sample_key = xxhash64(document_key()).alias("draw")
    doc_sizes = (
        docs.select("doc_id", sample_key, octet_length(text_or_empty()).alias("size"))
        .dropna()
        .distinct()
    )
    selected, remaining_bytes = [], limits.text_bytes
    for row in (
        doc_sizes.join(consistent_labels, "doc_id")
        .orderBy("draw")
        .limit(limits.documents)
        .collect()
    ):
        if row.size <= remaining_bytes:
            selected.append((row.draw, int(row.label)))
            remaining_bytes -= row.size
    spark = docs.sparkSession
    selected_df = broadcast(
        create_small_dataframe(spark, selected, "draw long, label int")
    )
    texts = (
        docs.select(sample_key, "text")
        .join(selected_df, "draw")
        .dropDuplicates(["draw"])
    )
    return materialize(texts.withColumn("text", valid_utf8_text()))
