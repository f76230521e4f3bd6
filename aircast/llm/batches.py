"""Helpers for tasks that process Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2**22

_CHUNK_BATCH_SIZE = 2**12
_CHUNK_CACHE_SIZE = 2**19


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose sizes sum to roughly `target_size`. Rows are never split."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly `target_bytes`, keeping a task's working memory independent of its batch size."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of all texts."""
    return np.frombuffer(
        to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


class ChunkedTexts:
    """Texts split into dictionary-encoded chunks, so that each `distinct` chunk is processed only once.

    `data` and `offsets` come from `to_byte_buffer`. `split_mask` marks the bytes that start a chunk within a text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray):
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        boundaries = np.flatnonzero(split_mask)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = chunks.dictionary_encode()
        self.distinct = encoded.dictionary
        self._codes = encoded.indices
        self._bounds = np.searchsorted(boundaries, offsets)

    def per_text(self, results: pa.Array, row_slice: slice) -> pa.LargeListArray:
        """Return the list of chunk results for each text in `row_slice`, given one result per distinct chunk."""
        offsets = self._bounds[row_slice.start : row_slice.stop + 1]
        return pa.LargeListArray.from_arrays(
            offsets - offsets[0], results.take(self._codes[offsets[0] : offsets[-1]])
        )


class ChunkCache:
    """A cache of per-chunk results that stops growing once full. Frequent chunks appear early, so they get cached.

    `compute` receives cache misses in sorted lists of bounded length and returns one result of type `kind` per chunk.
    """

    def __init__(self, compute: Callable[[list[str]], list], kind: pa.DataType):
        self._compute = compute
        self._chunks = pa.array([], pa.large_string())
        self._results = pa.array([], kind)

    def results(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each chunk, computing any cache misses. `chunks` must be distinct."""
        cache_indices = pc.index_in(chunks, self._chunks)
        misses = chunks.filter(cache_indices.is_null()).sort()
        batches = (
            misses[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(misses), _CHUNK_BATCH_SIZE)
        )
        computed = (
            pa.array(self._compute(batch.to_pylist()), self._results.type)
            for batch in batches
        )
        results = pa.concat_arrays([self._results, *computed])
        result_indices = pc.coalesce(
            cache_indices, pc.add(pc.index_in(chunks, misses), len(self._chunks))
        )
        if len(self._chunks) < _CHUNK_CACHE_SIZE:
            self._chunks, self._results = (
                pa.concat_arrays([self._chunks, misses]),
                results,
            )
        return results.take(result_indices)


class WorkerSingleton:
    """An object built once per Python worker from broadcast data, so that its caches are reused across tasks.

    A worker runs one task at a time and releases the object along with the broadcast. Caching does not affect results.
    """

    def __init__(self, spark: SparkSession, factory: Callable, data: object):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self):
        """Return this process's instance, building it on first access."""
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(state["data"])
        return state["built"]
