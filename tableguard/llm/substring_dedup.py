"""Exact substring deduplication (Lee et al., 2022): use suffix sorting to remove passages seen earlier in the corpus.

A single suffix array over the whole corpus cannot be distributed, and column-wise construction takes
one round per byte of the longest string. Texts are therefore split into short segments, such that
identical windows fall in segments with the same anchor, and the segments are partitioned by anchor:

1. Shuffle the segment metadata without the bytes. A segment with a unique anchor cannot match anything,
   and only the earliest of a set of identical segments needs to be sorted.
2. Fetch the bytes of the remaining candidates. Split hot anchors by their surrounding bytes.
3. Sort the suffixes of the segments in each task. Suffixes with a common prefix of at least the window
   size are identical windows, and all but the earliest are duplicates.
4. Join the duplicate spans back to their documents and remove them.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableguard.folders import StoragePath
from tableguard.llm.blocks import (
    Batches,
    split_balanced_ranges,
    get_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    local_indices,
)
from tableguard.llm.bwt import round_files, sort_suffixes
from tableguard.llm.corpus import DOC_ID, TEXT
from tableguard.llm.segments import anchor_length, hash_spans, extract_segments
from tableguard.llm.totals import uniform_hash
from tableguard.operators.joins import lookup
from tableguard.scratch import materialize, get_shared_folder, shuffles_released

WINDOW = 100
# Approximate maximum number of segments per anchor sent to a single task.
GROUP_SEGMENTS = 2000

# Groups are sorted together, in collections of about this many segments.
_SEGMENTS_PER_COLLECTION = 30_000
# The document sample is sized so that a hot anchor is expected to appear this many times.
_SAMPLE_HITS = 20
# Approximate maximum number of subsegments produced by splitting one segment.
_FAN_OUT = 8
_RUN_COLUMNS = ("doc_id", "start", "n_windows")


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW, group_segments: int = GROUP_SEGMENTS
) -> DataFrame:
    """Remove every byte covered by a substring of ``window_size`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset; a match may overlap itself but never crosses
    documents. Returns each row's ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, with
    ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes). ``kept`` is UTF-8, except that a
    span boundary may fall inside a multibyte character.

    Null, empty and short texts have nothing removed, and long texts are searched in full. Duplicate rows
    count as one document: they do not match each other, and each gets the same result. A row with a null
    id cannot be ordered, so it is returned intact and matches nothing. Other columns are not read, and
    empty input returns no rows.
    """
    if window_size < 1 or group_segments < 1:
        raise ValueError("window and group_segments must be positive")
    encoded = docs.selectExpr(
        DOC_ID, f"CAST(make_valid_utf8({TEXT}) AS BINARY) AS text"
    )
    docs_with_id = encoded.filter("doc_id IS NOT NULL")
    with shuffles_released(docs.sparkSession):
        candidates = materialize(
            _find_candidate_segments(docs_with_id, window_size, group_segments)
        )
        unresolved = materialize(
            _with_segment_bytes(
                candidates.filter("NOT is_copy"), docs_with_id, window_size
            )
        )
        segments, duplicates = _split_hot_anchors(
            unresolved, window_size, group_segments
        )
        runs = [
            candidates.filter("is_copy"),
            *duplicates,
            _find_repeated_runs(segments, window_size),
        ]
        spans = materialize(
            _merge_spans(
                reduce(DataFrame.union, (df.select(*_RUN_COLUMNS) for df in runs)),
                window_size,
            )
        )
    return _remove_spans(encoded, spans)


def _find_candidate_segments(
    docs: DataFrame, window_size: int, group_segments: int
) -> DataFrame:
    """Return segments that exactly duplicate an earlier one (``is_copy``) or share their anchor with others.

    Hot anchors are detected by sampling and salted across several groups. Sampling does not affect the
    final result: the first occurrence of a segment in each group is still compared with all the rest.
    """
    sample_fraction = min(1.0, _SAMPLE_HITS / group_segments)
    sample_counts = (
        extract_segments(
            docs.filter(f"{uniform_hash('doc_id')} < {sample_fraction}"), window_size
        )
        .groupBy("anchor")
        .count()
    )
    salt_counts = sample_counts.selectExpr(
        "anchor", f"ceil(count / {sample_fraction * group_segments}) AS n_groups"
    )
    salted = lookup(
        extract_segments(docs, window_size),
        materialize(salt_counts.filter("n_groups > 1")),
        ["anchor"],
    ).selectExpr(
        *_RUN_COLUMNS,
        "lead",
        "anchor",
        "digest",
        "CAST(pmod(xxhash64(doc_id, start), n_groups) AS INT) AS salt",
    )
    group_window = Window.partitionBy("anchor", "salt")
    return (
        salted.repartition("anchor", "salt")
        .withColumn(
            "is_copy",
            F.rank().over(
                Window.partitionBy("anchor", "salt", "digest").orderBy(*_RUN_COLUMNS)
            )
            > 1,
        )
        .withColumn(
            "varied",
            F.min("digest").over(group_window) < F.max("digest").over(group_window),
        )
        .filter("is_copy OR varied OR salt IS NOT NULL")
        .selectExpr(
            *_RUN_COLUMNS, "lead", "IF(is_copy, NULL, anchor) AS anchor", "is_copy"
        )
    )


def _with_segment_bytes(
    segments: DataFrame, docs: DataFrame, window_size: int
) -> DataFrame:
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, n_windows, lead, anchor)) AS wanted")
    )
    return (
        docs.join(segments_by_doc, "doc_id")
        .selectExpr("doc_id", "text", "inline(wanted)")
        .selectExpr(
            *_RUN_COLUMNS,
            "lead",
            "anchor",
            f"substring(text, start + 1, n_windows + {window_size - 1}) AS bytes",
        )
        .filter(f"length(bytes) = n_windows + {window_size - 1}")
    )


def _split_hot_anchors(
    segments: DataFrame, window_size: int, group_segments: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split anchors until none has too many segments, and return the segments and any duplicates removed.

    Identical windows have their anchor at the same offset, so windows can be grouped by ranges of that
    offset, and within a range by the bytes that all its windows cover. Narrower ranges share more bytes,
    and a range of one offset covers the whole window, which leaves one segment per group.
    """
    completed, duplicates = [], []
    stride = window_size - anchor_length(window_size) + 1
    while stride > 1:
        hot_anchors = materialize(
            segments.groupBy("anchor")
            .count()
            .filter(f"count > {group_segments}")
            .select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        stride = -(-stride // _FAN_OUT) if stride > 2 * _FAN_OUT else 1
        completed.append(lookup(segments, hot_anchors, ["anchor"], "left_anti"))
        subsegments = _split_by_offset_range(
            lookup(segments, hot_anchors, ["anchor"], "left_semi"), window_size, stride
        )
        first_occurrences = subsegments.groupBy("lead", "anchor", "bytes").agg(
            F.min(F.struct(*_RUN_COLUMNS)).alias("run")
        )
        segments = materialize(
            first_occurrences.select("run.*", "lead", "anchor", "bytes")
        )
        duplicates.append(
            subsegments.select(*_RUN_COLUMNS).join(
                segments, ["doc_id", "start"], "left_anti"
            )
        )
    return reduce(DataFrame.unionByName, completed, segments), duplicates


def _split_by_offset_range(
    segments: DataFrame, window_size: int, stride: int
) -> DataFrame:
    """Split segments into ranges of ``stride`` anchor offsets. Window i has its anchor at offset ``lead - i``."""
    return (
        segments.selectExpr(
            "*",
            f"explode(sequence((lead - n_windows + 1) div {stride}, lead div {stride})) AS step",
        )
        .selectExpr(
            "*",
            f"CAST(step * {stride} AS INT) AS nearest",
            f"nearest + {stride - 1} AS farthest",
        )
        .selectExpr(
            "*",
            "greatest(lead - farthest, 0) AS first",
            "least(lead - nearest + 1, n_windows) - first AS n",
        )
        .selectExpr(
            "doc_id",
            "start + first AS start",
            "n AS n_windows",
            "lead - first AS lead",
            f"xxhash64(step, substring(bytes, lead - nearest + 1, {window_size - stride + 1})) AS anchor",
            f"substring(bytes, first + 1, n + {window_size - 1}) AS bytes",
        )
    )


def _find_repeated_runs(segments: DataFrame, window_size: int) -> DataFrame:
    scratch_uri = StoragePath(
        segments.sparkSession, get_shared_folder(segments.sparkSession)
    ).uri()

    def find_repeats(batches: Batches) -> Batches:
        with round_files(scratch_uri) as filesystem:
            for batch in batches:
                groups = _filter_matchable_segments(batch["members"], window_size)
                for start, end in split_balanced_ranges(
                    groups.value_lengths().to_numpy(), _SEGMENTS_PER_COLLECTION
                ):
                    yield _find_repeats_in_collection(
                        groups[start:end].flatten(), window_size, filesystem
                    )

    groups = segments.groupBy("anchor").agg(
        F.expr("collect_list(struct(doc_id, start, lead, bytes)) AS members")
    )
    candidate_groups = groups.filter("size(members) > 1").select("members")
    return map_batches(
        candidate_groups, find_repeats, "doc_id bigint, start int, n_windows int"
    )


def _filter_matchable_segments(groups: pa.ListArray, window_size: int) -> pa.ListArray:
    """Prune segments that cannot match before sorting: those where every offset range has unique common bytes."""
    segments = groups.flatten()
    stride = -(-window_size // _FAN_OUT)
    data, offsets = get_bytes_and_offsets(segments.field("bytes"))
    anchor_offsets = segments.field("lead").to_numpy()
    n_ranges = (
        anchor_offsets // stride
        - (anchor_offsets + window_size - np.diff(offsets)) // stride
        + 1
    )
    segment_idx = np.repeat(np.arange(len(segments)), n_ranges)
    starts = (offsets[:-1] + anchor_offsets % stride)[
        segment_idx
    ] + stride * local_indices(n_ranges)
    _, hash_idx, hash_counts = np.unique(
        hash_spans(data, starts, starts + window_size - stride + 1),
        return_inverse=True,
        return_counts=True,
    )
    is_matchable = (
        np.bincount(segment_idx[hash_counts[hash_idx] > 1], minlength=len(segments)) > 0
    )
    group_offsets = lengths_to_offsets(is_matchable)[
        lengths_to_offsets(groups.value_lengths().to_numpy())
    ]
    return pa.ListArray.from_arrays(
        np.unique(group_offsets), segments.filter(is_matchable)
    )


def _find_repeats_in_collection(
    segments: pa.StructArray, window_size: int, filesystem: FileSystem
) -> pa.RecordBatch:
    """Return the runs of windows that duplicate an earlier window in the same collection of segments."""
    data, offsets = get_bytes_and_offsets(segments.field("bytes"))
    suffix_order = sort_suffixes(data, offsets, filesystem)
    n_windows = np.diff(offsets) - window_size + 1
    window_offsets = local_indices(n_windows)
    group_ids = np.cumsum(suffix_order.common < window_size, dtype=np.int32)[
        suffix_order.rows[np.repeat(offsets[:-1], n_windows) + window_offsets]
    ]

    doc_ids, doc_rank = np.unique(
        segments.field("doc_id").to_numpy(), return_inverse=True
    )
    positions = (
        np.repeat(doc_rank << 32 | segments.field("start").to_numpy(), n_windows)
        + window_offsets
    )
    first_positions = np.full(len(suffix_order.common) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_positions, group_ids, positions)

    duplicate_positions = positions[positions > first_positions[group_ids]]
    run_starts = np.flatnonzero(np.diff(duplicate_positions, prepend=-2) != 1)
    return pa.record_batch(
        {
            "doc_id": doc_ids[duplicate_positions[run_starts] >> 32],
            "start": duplicate_positions[run_starts].astype(np.int32),
            "n_windows": np.diff(run_starts, append=len(duplicate_positions)).astype(
                np.int32
            ),
        }
    )


def _merge_spans(runs: DataFrame, window_size: int) -> DataFrame:
    """Merge each document's duplicate runs into maximal spans.

    Runs never share a window, so sorting by start also sorts by end. Highly repetitive text has one run
    per byte, so only the runs that start or end a span are collected.
    """
    over_clause = "OVER (PARTITION BY doc_id ORDER BY start, end)"
    return (
        runs.selectExpr(
            "doc_id", "start", f"start + n_windows + {window_size - 1} AS end"
        )
        .selectExpr(
            "doc_id",
            f"IF(lag(end) {over_clause} >= start, NULL, start) AS opens",
            f"IF(lead(start) {over_clause} <= end, NULL, end) AS closes",
        )
        .filter("opens IS NOT NULL OR closes IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_list(opens)) AS start"),
            F.expr("sort_array(collect_list(closes)) AS end"),
        )
        .select("doc_id", F.arrays_zip("start", "end").alias("spans"))
    )


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    gap_start = "coalesce(get(spans, i - 1).end, 0)"
    gap_end = "coalesce(get(spans, i).start, n_bytes)"
    # Strings can be concatenated in linear time, but binary values cannot. Casting between them preserves the bytes.
    gap_text = (
        f"CAST(substring(texts, {gap_start} + 1, {gap_end} - {gap_start}) AS STRING)"
    )
    # Bind the text as a lambda argument so it is read once; a column reference would copy it for every span.
    kept_parts = f"transform(array(text), texts -> transform(sequence(0, size(spans)), i -> {gap_text}))[0]"
    return (
        docs.join(spans, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "text",
            "length(text) AS n_bytes",
            "coalesce(spans, array()) AS spans",
        )
        .selectExpr(
            "doc_id",
            "n_bytes",
            "spans",
            f"CAST(concat_ws('', {kept_parts}) AS BINARY) AS kept",
        )
        .withColumn("n_bytes", F.col("n_bytes").cast("bigint"))
    )
