"""Split texts into short overlapping segments so that identical windows can be grouped by key.

A window's *anchor* is its minimizer (Roberts et al., 2004): the fixed-length substring with the lowest
hash, taking the leftmost on a tie. It depends only on the window's contents, so identical windows have
the same anchor. Adjacent windows usually share an anchor, and each run that does forms one *segment*.
Every window belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tableguard.llm.blocks import Batches, get_bytes_and_offsets, map_batches

# Small enough for the working arrays to fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)
# Fibonacci hashing constant: an odd number close to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_length(window_size: int) -> int:
    """Return the largest power of two up to a third of the window, which keeps chance matches rare and segments long."""
    return 1 << max(window_size // 3, 1).bit_length() - 1


def extract_segments(docs: DataFrame, window_size: int) -> DataFrame:
    """Return segment metadata, without the segment bytes, for each ``doc_id`` and binary ``text``.

    A segment covers ``n_windows`` windows from ``start``. ``anchor`` is the hash of the anchor, ``lead`` is
    the anchor's byte offset within the segment, and ``digest`` is the hash of the whole segment.
    """

    def compute_metadata(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["text"])
            for starts, ends, anchor_offsets, anchor_hashes in _iter_segment_batches(
                data, offsets, window_size
            ):
                doc_idx = np.searchsorted(offsets, starts, "right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_idx),
                        "start": (starts - offsets[doc_idx]).astype(np.int32),
                        "n_windows": (ends - starts).astype(np.int32),
                        "lead": anchor_offsets.astype(np.int32),
                        "anchor": anchor_hashes.view(np.int64),
                        "digest": hash_spans(data, starts, ends + window_size - 1),
                    }
                )

    schema = "doc_id bigint, start int, n_windows int, lead int, anchor bigint, digest bigint"
    return map_batches(docs, compute_metadata, schema)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each byte range ``[start, end)``."""
    spans = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(map(xxh3_64_intdigest, spans), np.uint64).view(np.int64)


def _iter_segment_batches(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of segments as arrays of start window, exclusive end window, anchor offset and anchor hash."""
    anchor_size = anchor_length(window_size)
    batch_start = 0
    n_windows = len(data) - window_size + 1
    # Segments also break at the start of a text, and where windows begin to extend past its end.
    text_boundaries = np.union1d(offsets, offsets - window_size + 1)
    while batch_start < n_windows:
        hashes = _substring_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + 2 * window_size],
            anchor_size,
        )
        min_positions = _sliding_argmin(hashes, window_size - anchor_size + 1)
        batch_end = batch_start + len(min_positions)
        is_start = np.append(True, min_positions[1:] != min_positions[:-1])
        is_start[
            text_boundaries[
                slice(*np.searchsorted(text_boundaries, [batch_start, batch_end]))
            ]
            - batch_start
        ] = True
        # The last segment may be incomplete, so defer it to the next batch unless the data ends here.
        bounds = (
            np.flatnonzero(np.append(is_start, batch_end == n_windows)) + batch_start
        )
        within_text = (
            bounds[:-1] + window_size
            <= offsets[np.searchsorted(offsets, bounds[:-1], "right")]
        )
        starts = bounds[:-1][within_text]
        ends = bounds[1:][within_text]
        anchor_positions = min_positions[starts - batch_start]
        yield starts, ends, anchor_positions + batch_start - starts, hashes[
            anchor_positions
        ]
        batch_start = bounds[-1]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, doubling the hashed span at each step."""
    hashes, span = data.astype(np.uint64), 1
    while span < length:
        mixed = hashes[:-span] * _HASH_MULTIPLIER
        if span >= 8:
            mixed ^= mixed >> np.uint64(29)
        mixed += hashes[span:]
        hashes, span = mixed, 2 * span
    return hashes * _HASH_MULTIPLIER


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)
