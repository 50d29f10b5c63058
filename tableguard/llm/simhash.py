"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), joined on Golay-code keys.

Fingerprints are deduplicated and then bucketed by their fuzzy keys. Those in the same bucket are
compared by Hamming distance, and the resulting edges are grouped into connected components.

A cluster of near duplicates can create a hot key with arbitrarily many fingerprints. An edge that can only
be found through hot keys has both endpoints in those buckets, so only their fingerprints are rekeyed using
more bits. The longest keys mask twelve bits, which bounds bucket size and keeps the work linear in corpus size.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tableguard.llm.blocks import Batches, map_batches, local_indices
from tableguard.llm.corpus import (
    DOC_ID,
    TEXT,
    select_kept_documents,
    get_shuffle_partitions,
)
from tableguard.llm.golay import MAX_DISTANCE, fuzzy_keys
from tableguard.operators.components import connected_components
from tableguard.operators.joins import lookup
from tableguard.operators.sieve import sparse_join
from tableguard.scratch import materialize

SHINGLE_WORDS = 3
# A key with more fingerprints than this is treated as a hot key.
BUCKET_SIZE = 1024

_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_FINGERPRINTS_PER_BATCH = 2048

# Maps fingerprints to parallel arrays of bucket keys and the fingerprint for each key.
_KeyScheme = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bitwise strict majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased. Every occurrence of a shingle counts, a text shorter than a shingle is
    treated as a single shingle, and a text without words has the fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + shift : start + shift + _SHINGLES_PER_BATCH]
            for shift in range(width)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Two documents match if the Hamming distance between their fingerprints is at most ``max_distance``, and
    no match is missed. Texts are not truncated. Null and blank texts have the fingerprint 0, which matches
    like any other. A bit set in exactly half of the shingle hashes is left unset. Duplicate rows each get a
    result, rows with a null id are dropped, other columns are not read, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {MAX_DISTANCE}"
        )
    fingerprints = materialize(
        _compute_fingerprints(docs.filter("doc_id IS NOT NULL"), shingle_words)
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.expr("min(doc_id) AS first_id"))
    )
    edges = find_similarity_edges(
        nodes.select("fingerprint"), max_distance, bucket_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = nodes.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    component_ids = members.groupBy("component").agg(
        F.expr("min(first_id) AS component_id")
    )
    labeled_nodes = lookup(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, labeled_nodes, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns. Duplicate rows are returned once."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return select_kept_documents(
        docs, components.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` over distinct fingerprints, with the same connectivity as all pairs within ``max_distance``."""

    def verify_candidates(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                list(_find_spanning_edges(batch["members"], max_distance)), ["a", "b"]
            )

    return map_batches(
        build_candidate_buckets(fingerprints, bucket_size),
        verify_candidates,
        "a bigint, b bigint",
    )


def build_candidate_buckets(
    fingerprints: DataFrame, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return buckets of ``members`` such that any two distinct fingerprints within Hamming distance 3 share a bucket.

    A bucket has at most ``bucket_size`` members, or up to 4,096 if they differ only in the same twelve bits.
    """
    levels = (
        (fuzzy_keys, f"count > {bucket_size}"),
        (partial(masked_keys, n_blocks=8), f"count > {bucket_size}"),
        (partial(masked_keys, n_blocks=16), "false"),
    )
    buckets = []
    for key_scheme, is_hot in levels:
        keyed = _explode_bucket_keys(fingerprints, key_scheme)
        shared_keys = materialize(keyed.groupBy("key").count().filter("count > 1"))
        normal_keys = shared_keys.filter(f"NOT ({is_hot})")
        hot_keys = shared_keys.filter(is_hot)
        members = sparse_join(keyed, normal_keys.select("key"), ["key"], "left_semi")
        buckets.append(
            members.groupBy("key").agg(F.expr("collect_list(fingerprint) AS members"))
        )
        if hot_keys.isEmpty():
            break
        hot_key_members = sparse_join(
            keyed, hot_keys.select("key"), ["key"], "left_semi"
        )
        fingerprints = materialize(hot_key_members.select("fingerprint").distinct())
    return reduce(DataFrame.union, buckets).select("members")


def masked_keys(
    fingerprints: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate a key for each way to mask three blocks, so fingerprints that differ in up to three bits share a key."""
    block_bits = 64 // n_blocks
    block_masks = [(1 << block_bits) - 1 << block_bits * i for i in range(n_blocks)]
    masks = np.array(
        [
            sum(masked_blocks)
            for masked_blocks in combinations(block_masks, MAX_DISTANCE)
        ],
        np.uint64,
    )
    # Salt the keys to avoid collisions between different masks.
    salts = np.array(
        [xxh64_intdigest(mask.to_bytes(8)) for mask in masks.tolist()], np.uint64
    )
    keys = (fingerprints.view(np.uint64)[:, None] | masks) ^ salts
    return keys.view(np.int64).ravel(), np.repeat(fingerprints, len(masks))


def _explode_bucket_keys(fingerprints: DataFrame, key_scheme: _KeyScheme) -> DataFrame:
    def generate_keys(batches: Batches) -> Batches:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), _FINGERPRINTS_PER_BATCH):
                yield pa.record_batch(
                    [*key_scheme(values[start : start + _FINGERPRINTS_PER_BATCH])],
                    ["key", "fingerprint"],
                )

    # Each row explodes into fifty or more, so sizing partitions by input bytes would give too few.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    return map_batches(repartitioned, generate_keys, "key bigint, fingerprint bigint")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = pa.array(
                (
                    compute_simhash(text.as_py(), shingle_words)
                    for text in batch["text"]
                ),
                pa.int64(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    encoded = docs.selectExpr(DOC_ID, f"CAST({TEXT} AS BINARY) AS text")
    return map_batches(encoded, hash_texts, "doc_id bigint, fingerprint bigint")


def _find_spanning_edges(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare pairs within each bucket and return an edge from each non-root fingerprint to its component's minimum."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    unique_members, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(unique_members))
    bits = members.view(np.uint64)
    positions = local_indices(sizes)
    indices = np.arange(len(members))
    for lag in count(1):
        indices = indices[positions[indices] >= lag]
        if not len(indices):
            break
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices - lag]) <= max_distance
        ]
        _union_sets(roots, node_ids[matches], node_ids[matches - lag])
    has_parent = roots != np.arange(len(roots))
    return unique_members[has_parent], unique_members[roots[has_parent]]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each node pair in place, compressing paths so every node points to the minimum of its set."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
