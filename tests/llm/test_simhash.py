import random
import re
from collections import defaultdict
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pytest
from xxhash import xxh64_intdigest
from tableguard.llm.golay import decode, fuzzy_keys
from tableguard.llm.simhash import (
    build_candidate_buckets,
    drop_near_duplicates,
    find_near_duplicates,
    compute_simhash,
    masked_keys,
    find_similarity_edges,
)
from tests.llm.support import make_corpus_df, generate_text, split_words
from tests.support.compare import to_multiset
from tests.support.shuffles import run_without_broadcasts


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def test_golay_code_is_perfect():
    assert set(np.bincount(decode(np.arange(2**23)))) == {2**11}


@pytest.mark.parametrize(
    ("scheme", "seed"),
    [
        *((fuzzy_keys, seed) for seed in range(8)),
        *((partial(masked_keys, n_blocks=n), n) for n in (8, 16)),
    ],
)
def test_fingerprints_within_hamming_distance_three_share_a_key(scheme, seed):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    fingerprints = (
        np.array(flip_masks, np.uint64)
        ^ np.uint64(seed and random.Random(seed).getrandbits(64))
    ).view(np.int64)
    keys, key_fingerprints = scheme(fingerprints)
    assert set(
        key_fingerprints[np.isin(keys, keys[key_fingerprints == fingerprints[0]])]
    ) == set(fingerprints)


@pytest.mark.parametrize(
    "text",
    ["", "One", "one TWO", "ÄA b c d", "a tie of four", "again " * 9 + "and done"],
)
def test_simhash_matches_reference_for_short_texts_and_ties(text):
    assert compute_simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 1024), (3, 4), (1, 4)])
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(1), {0}
    current = centre = rng.getrandbits(64)
    for _ in range(300):
        current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints |= {
            current,
            centre
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 6))),
        }
    fingerprints = [bits - 2**63 for bits in fingerprints]
    edges_df = find_similarity_edges(
        spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint bigint"),
        distance,
        bucket_size,
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_avoids_all_pairs_comparison_when_fingerprints_share_two_segments(spark):
    skewed_df = (
        spark.range(4000)
        .selectExpr("shiftleft(xxhash64(id), 43) AS fingerprint")
        .distinct()
    )
    bucket_sizes = [
        size
        for (size,) in to_multiset(
            build_candidate_buckets(skewed_df, bucket_size=50), "size(members)"
        ).elements()
    ]
    assert max(bucket_sizes) <= 50
    assert sum(comb(size, 2) for size in bucket_sizes) < comb(4000, 2) / 5


def test_shuffles_fingerprints_only_for_shared_keys(spark):
    fingerprints_df = spark.range(2001).selectExpr(
        "xxhash64(id % 2000) ^ (id DIV 2000) AS fingerprint"
    )
    edges, n_shuffled = run_without_broadcasts(
        spark,
        lambda: find_similarity_edges(fingerprints_df).distinct(),
        "key",
        "fingerprint",
    )
    assert [edge["a"] ^ edge["b"] for edge in edges.to_pylist()] == [1]
    assert n_shuffled < 2000


def test_unrelated_fingerprints_have_few_key_collisions():
    fingerprints_by_key = defaultdict(set)
    for key, fingerprint in zip(
        *fuzzy_keys(np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 5000))
    ):
        fingerprints_by_key[key].add(fingerprint)
    assert (
        sum(len(fingerprints) > 1 for fingerprints in fingerprints_by_key.values()) < 10
    )


def test_keeps_one_document_per_cluster_with_all_columns(spark):
    text = generate_text(1, 3000)
    docs = make_corpus_df(
        spark,
        [
            (3, text),
            *[(2, text.upper() + " end")] * 2,
            (5, generate_text(2, 50)),
            (None, ""),
        ],
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.filter("doc_id IN (2, 5)").distinct()
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicates(make_corpus_df(spark, []), max_distance=4)
