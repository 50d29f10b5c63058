"""Array helpers for tasks that process Arrow batches."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing the worker's unused memory after each task."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply_and_release, schema)


def release_memory() -> None:
    """Release the Python worker's unused memory to the operating system.

    Workers are reused across tasks and would otherwise hold their peak memory while the executor needs it to sort.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges of similar total size, each at most ``limit`` plus one item."""
    if len(sizes):
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        total = max(int(offsets[-1] + sizes[-1]), 1)
        range_ids = offsets * -(-total // limit) // total
        yield from pairwise(
            [0, *(np.flatnonzero(np.diff(range_ids)) + 1).tolist(), len(sizes)]
        )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``text`` each, to limit a task's working memory."""
    for batch in batches:
        for start, end in split_balanced_ranges(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each length ``n``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and item offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
