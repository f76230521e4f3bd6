"""Exact top-k search by inner product.

Queries and candidate rows are hash-partitioned into blocks of bounded size. Each pair of blocks is indexed in cover
trees and searched with a dual-tree traversal. Spark then merges the results per query. Nothing is broadcast, so both
sides may be large.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from aircast.llm.cover_tree import NO_SCORE, DualTreeSearch
from aircast.llm.groups import with_row_ids

BLOCK_ROWS = 8192

_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_row", "query_id", "vec_id", "score")]
)


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantise each component x to floor(scale * x). Non-finite components become null."""
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    return transform(
        scaled, lambda component: when(F.abs(component) < math.inf, floor(component))
    )


def search_top_k(
    queries: DataFrame, rows: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` matches per query, by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ties go to the smaller id, and
    a query never matches its own id. Rows with a null id, vector or component are dropped. Shorter vectors are treated
    as zero-padded. Neither input is deduplicated: every row is a candidate and every query gets its own results. If
    either input is empty, so is the output. `block_rows` controls task size and does not affect the result.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive.")
    queries, n_query_blocks = _assign_blocks(queries, "query_block", block_rows)
    rows, n_row_blocks = _assign_blocks(rows, "row_block", block_rows)

    def replicate(df: DataFrame, other_block_col: str, n_blocks: int):
        replicated = df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        # Block pairs are small but compute-heavy, so fix the partition count to stop AQE coalescing them by size.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return replicated.repartition(n_partitions, "query_block", "row_block").groupBy(
            "query_block", "row_block"
        )

    pairs = replicate(queries, "row_block", n_row_blocks).cogroup(
        replicate(rows, "query_block", n_query_blocks)
    )
    matches = pairs.applyInArrow(
        lambda query_block, row_block: _search_blocks(query_block, row_block, k),
        ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names),
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = with_row_ids(typed).filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    n_blocks = max(math.ceil(valid.count() / block_rows), 1)
    return (
        valid.withColumn(
            block_col, pmod(xxhash64("row_id"), lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _search_blocks(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    if not (queries.num_rows and rows.num_rows):
        return _MATCH_SCHEMA.empty_table()
    query_vectors = _to_matrix(queries["vector"])
    row_vectors = _to_matrix(rows["vector"])
    n_dims = min(query_vectors.shape[1], row_vectors.shape[1])
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    top_k = DualTreeSearch(
        query_vectors[:, :n_dims], query_ids, row_vectors[:, :n_dims], row_ids, k
    )
    query, rank = np.nonzero(top_k.scores != NO_SCORE)
    columns = [
        queries["row_id"].take(query),
        query_ids[query],
        top_k.ids[query, rank],
        top_k.scores[query, rank],
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
