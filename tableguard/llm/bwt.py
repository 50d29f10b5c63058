"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many short strings.

Implements the algorithm of Bauer, Cox and Rosone ("Lightweight LCP construction for next-generation
sequencing datasets", 2012). Each round inserts one more symbol of every string, from last to first.
The partial BWT and longest common prefix (LCP) array are stored in a file, which each round reads
sequentially while writing the next. Only one page and a few numbers per string are held in memory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem, SubTreeFileSystem

PAGE_ROWS = 2**18

# Sentinel that precedes the first byte of a string. UTF-8 never uses this byte.
_START_SYMBOL = 0xFF
_ALPHABET = np.arange(256, dtype=np.uint8)
_NO_STRING = -1


class SuffixOrder(NamedTuple):
    """Suffix sort order of a string collection. Empty suffixes come first, by descending string length."""

    # Inverse suffix array: for each byte of the collection, the row of the suffix that starts there.
    rows: np.ndarray
    # LCP array: for each row, the length in bytes of the prefix shared with the previous row's suffix.
    common: np.ndarray


class _Insertions(NamedTuple):
    """Suffixes to insert in one round, in ascending row order."""

    strings: np.ndarray
    rows: np.ndarray
    # LCP of each suffix with the previous and next row after insertion.
    above: np.ndarray
    below: np.ndarray


@contextmanager
def round_files(shared_folder: str) -> Iterator[FileSystem]:
    """Create a temporary directory for one task's round files and delete it on exit."""
    fs, root = FileSystem.from_uri(shared_folder.replace("s3a://", "s3://", 1))
    temp_dir = f"{root}/tableguard-rounds-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield SubTreeFileSystem(temp_dir, fs)
    finally:
        fs.delete_dir(temp_dir)


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, fs: FileSystem, page_rows: int = PAGE_ROWS
) -> SuffixOrder:
    """Sort all suffixes of the strings delimited by ``offsets`` in UTF-8 ``data``. Ties follow empty-suffix order.

    Shorter strings start in later rounds, so all finish together and no round copies a completed string.
    """
    by_length = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[by_length]
    lengths = np.diff(offsets)[by_length]
    max_length = int(lengths.max(initial=0))
    lcp_dtype = np.min_scalar_type(max_length + 1)
    string_ids = np.empty(0, np.int64)
    symbols = np.empty(0, np.uint8)
    n_rows = 0
    planner = _InsertionPlanner(len(starts), lcp_dtype)
    fs.open_output_stream(f"{max_length + 1}").close()
    for column in reversed(range(max_length + 1)):
        pending = planner.next_round(
            string_ids, symbols, n_joined=np.count_nonzero(lengths >= column)
        )
        string_ids = pending.strings
        n_rows = n_rows + len(pending.strings)
        planner = _InsertionPlanner(len(starts), lcp_dtype)
        symbols = (
            data[starts[string_ids] + column - 1]
            if column
            else np.full(len(string_ids), _START_SYMBOL, np.uint8)
        )
        with fs.open_input_stream(f"{column + 1}") as source, fs.open_output_stream(
            f"{column}"
        ) as sink:
            for page in _merge_insertions(
                _PageReader(source, lcp_dtype), pending, symbols, n_rows, page_rows
            ):
                _PageReader.write(sink, *page[:2])
                planner.scan(*page)
        fs.delete_file(f"{column + 1}")

    with fs.open_input_stream("0") as final_file:
        bwt, lcp = _PageReader(final_file, lcp_dtype).take(n_rows)
    return SuffixOrder(_build_inverse_suffix_array(bwt, starts, starts + lengths), lcp)


class _PageReader:
    """Sequential reader for a round file. Each page stores its row count, BWT symbols and LCP values."""

    def __init__(self, file: NativeFile, lcp_dtype: np.dtype) -> None:
        self._file = file
        self._symbols = np.empty(0, np.uint8)
        self._common = np.empty(0, lcp_dtype)

    @staticmethod
    def write(file: NativeFile, symbols: np.ndarray, lcp: np.ndarray) -> None:
        file.writelines([len(symbols).to_bytes(8), symbols, lcp])

    def take(self, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        symbols, lcp = [self._symbols], [self._common]
        while sum(map(len, symbols)) < n_rows:
            if not (size := int.from_bytes(self._file.read(8))):
                raise EOFError("a round file is shorter than it was written")
            symbols.append(np.frombuffer(self._file.read(size), np.uint8))
            lcp.append(
                np.frombuffer(
                    self._file.read(size * self._common.itemsize), self._common.dtype
                )
            )
        symbols = np.concatenate(symbols)
        lcp = np.concatenate(lcp)
        self._symbols, self._common = symbols[n_rows:], lcp[n_rows:]
        return symbols[:n_rows], lcp[:n_rows]


def _merge_insertions(
    reader: _PageReader,
    pending: _Insertions,
    new_symbols: np.ndarray,
    n_rows: int,
    page_rows: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each page of the merged BWT as its symbols, LCP values, inserted rows and their string ids."""
    for start in range(0, n_rows, page_rows):
        size = min(page_rows, n_rows - start)
        in_page = slice(*np.searchsorted(pending.rows, [start, start + size]))
        successor_in_page = slice(
            *np.searchsorted(pending.rows, [start - 1, start + size - 1])
        )
        new_rows = pending.rows[in_page] - start
        is_existing = np.ones(size, bool)
        is_existing[new_rows] = False
        symbols = np.empty(size, np.uint8)
        lcp = np.empty(size, pending.above.dtype)
        symbols[is_existing], lcp[is_existing] = reader.take(size - len(new_rows))
        lcp[pending.rows[successor_in_page] + 1 - start] = pending.below[
            successor_in_page
        ]
        symbols[new_rows], lcp[new_rows] = new_symbols[in_page], pending.above[in_page]
        yield symbols, lcp, new_rows, pending.strings[in_page]


class _InsertionPlanner:
    """Computes the insertion row of each string's next suffix while scanning a round's pages.

    The next suffix is the current one with its BWT symbol prepended. Its rank among suffixes starting with that
    symbol equals the current row's rank among rows with that symbol, and its LCP with each neighbour is one more
    than the current row's LCP with the nearest such row. Only each symbol's last row is carried across pages.
    """

    def __init__(self, n_strings: int, lcp_dtype: np.dtype) -> None:
        self._rank = np.zeros(n_strings, np.int64)
        self._above, self._below = np.zeros((2, n_strings), lcp_dtype)
        self._seen = np.zeros(len(_ALPHABET), np.int64)
        self._carried = (
            np.empty(0, np.uint8),
            np.empty(0, lcp_dtype),
            np.empty(0, np.int32),
        )

    def scan(
        self,
        symbols: np.ndarray,
        lcp: np.ndarray,
        new_rows: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        carried_symbols, carried_lcp, carried_ids = self._carried
        symbols = np.concatenate([carried_symbols, symbols])
        lcp = np.concatenate([carried_lcp, lcp])
        row_to_string = np.full(len(symbols), _NO_STRING, np.int32)
        (
            row_to_string[: len(carried_ids)],
            row_to_string[len(carried_ids) + new_rows],
        ) = (carried_ids, string_ids)
        self._seen[carried_symbols] -= 1

        order = np.argsort(symbols, kind="stable")
        bucket_ends = np.searchsorted(symbols, _ALPHABET, "right", order)
        counts = np.diff(bucket_ends, prepend=0)
        indices = np.flatnonzero((row_to_string != _NO_STRING).take(order))
        rows = order[indices]
        string_id = row_to_string[rows]
        symbol = symbols[rows]
        rank = indices - (bucket_ends - counts)[symbol]
        self._rank[string_id] = self._seen[symbol] + rank
        has_prev = rank > 0
        has_next = indices + 1 < bucket_ends[symbol]
        self._above[string_id[has_prev]] = 1 + _common_prefix_lengths(
            lcp, order[indices[has_prev] - 1], rows[has_prev]
        )
        self._below[string_id[has_next]] = 1 + _common_prefix_lengths(
            lcp, rows[has_next], order[indices[has_next] + 1]
        )

        last = np.sort(order[bucket_ends[counts > 0] - 1])
        self._carried = (
            symbols[last],
            np.minimum.reduceat(lcp, np.append(0, last[:-1] + 1)),
            row_to_string[last],
        )
        self._seen += counts

    def next_round(
        self, string_ids: np.ndarray, symbols: np.ndarray, n_joined: int
    ) -> _Insertions:
        """Return the empty suffixes of newly added strings, followed by each existing string's next suffix."""
        by_row = np.argsort(symbols, kind="stable")
        new_string_ids = np.arange(len(string_ids), n_joined)
        bucket_starts = n_joined + np.cumsum(self._seen) - self._seen
        rows = np.append(
            new_string_ids,
            bucket_starts[symbols[by_row]] + self._rank[string_ids[by_row]],
        )
        string_ids = np.append(new_string_ids, string_ids[by_row])
        return _Insertions(
            string_ids, rows, self._above[string_ids], self._below[string_ids]
        )


def _common_prefix_lengths(
    lcp: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows, computed as a range minimum over the LCP array."""
    lengths = lcp[ends]
    # reduceat also reduces from each range's end to the next one's start. Descending order makes that free.
    non_adjacent = np.flatnonzero(ends - starts > 1)[::-1]
    if len(non_adjacent):
        minima = np.minimum.reduceat(
            lcp[: ends.max() + 1],
            np.column_stack([starts + 1, ends])[non_adjacent].ravel(),
        )
        lengths[non_adjacent] = np.minimum(lengths[non_adjacent], minima[::2])
    return lengths


def _build_inverse_suffix_array(
    bwt: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Map byte positions to suffix rows by following the LF mapping backwards from each string's empty suffix."""
    n_strings = len(starts)
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        n_strings, n_strings + len(bwt), dtype=np.int32
    )
    inverse_suffix_array = np.empty(len(bwt) - n_strings, np.int32)
    rows, positions = np.arange(n_strings), ends
    while (active := positions > starts).any():
        rows = lf_mapping[rows[active]]
        starts = starts[active]
        positions = positions[active] - 1
        inverse_suffix_array[positions] = rows
    return inverse_suffix_array
