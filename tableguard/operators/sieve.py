"""Bloom filter prefiltering, to process a few rows of a large table without shuffling the rest.

The Bloom filter is stored as a table of 64-bit words. Its size is bounded, so it can be broadcast even
when the keys themselves cannot. It passes every row with a matching key, plus a few false positives,
and an exact step then runs on those candidates. More keys raise the false positive rate, which costs
time but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import any_of
from tableguard.operators.joins import distinct_keys, is_broadcastable, lookup
from tableguard.operators.keys import drop_copies
from tableguard.operators.skew import (
    Transform,
    apply_with_skew_split,
    make_key_partitioner,
    hot_key_test,
)
from tableguard.operators.unions import union_all
from tableguard.scratch import materialize

SIEVE_WORDS = 2**20

# Offsets in a key's hash from which its bit indexes are read. The lowest 20 bits select the word.
_BIT_INDEX_SHIFTS = (40, 46, 52, 58)

KeyedTable = tuple[DataFrame, Sequence[str]]


def split_by_bloom_filter(
    rows: DataFrame, keyed_tables: Sequence[KeyedTable]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match one of the tables on its key and those that definitely match none.

    Key columns must have the same types on both sides.
    """
    joined, conditions = rows, []
    for index, (table, key) in enumerate(keyed_tables):
        hash_col, word_index_col, word_col = (
            f"sieve_{name}_{index}" for name in ("digest", "place", "word")
        )
        hash_expr = f"xxhash64({', '.join(key)}) AS {hash_col}"
        word_index = f"({hash_col} & {SIEVE_WORDS - 1})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in _BIT_INDEX_SHIFTS
        )
        hashes_by_word = table.selectExpr(hash_expr).groupBy(
            F.expr(f"{word_index} AS {word_index_col}")
        )
        bloom_filter = F.broadcast(
            hashes_by_word.agg(F.expr(f"bit_or({bitmask}) AS {word_col}"))
        )
        joined = joined.selectExpr("*", hash_expr).join(
            bloom_filter, F.expr(f"{word_index} = {word_index_col}"), "left"
        )
        conditions.append(f"(({bitmask}) & ~coalesce({word_col}, 0)) = 0")
    might_match = any_of(conditions)
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        f"NOT {might_match}"
    ).select(*rows.columns)


def sparse_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or semi ``lookup``, optimized for when most rows have no match."""
    if is_broadcastable(table):
        return lookup(rows, F.broadcast(table), key, how)
    return lookup(split_by_bloom_filter(rows, [(table, key)])[0], table, key, how)


def with_sparse_match(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi join like ``with_match``, optimized for when most rows have no match."""
    return sparse_join(rows, distinct_keys(other, key), key, "left_semi").select(
        *rows.columns
    )


def sparse_lookup(rows: DataFrame, keyed_tables: Sequence[KeyedTable]) -> DataFrame:
    """Run a left ``lookup`` against each table, optimized for when most rows match none of them."""
    large_tables = []
    for table, key in keyed_tables:
        if is_broadcastable(table):
            rows = lookup(rows, F.broadcast(table), key)
        else:
            large_tables.append((table, key))
    if not large_tables:
        return rows
    candidates, unmatched = split_by_bloom_filter(rows, large_tables)
    for table, key in large_tables:
        candidates = lookup(candidates, table, key)
    return union_all([candidates, unmatched])


def measured(rows: DataFrame) -> DataFrame:
    """Materialize a small subset unless already broadcastable, since Spark estimates it at its source's size."""
    return rows if is_broadcastable(rows) else materialize(rows)


def apply_to_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    resolve: Transform,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``resolve`` to rows with duplicate keys. It must leave any other rows it receives unchanged.

    Duplicates are found by shuffling only hashes. ``keys_from`` is a cheaper source of at least every row's key.
    """
    source = rows if keys_from is None else keys_from
    if is_broadcastable(source):
        return resolve(rows)
    hash_expr = f"xxhash64({', '.join(key)}) AS repeat_digest"
    duplicate_hashes = materialize(
        _find_duplicate_keys(source.selectExpr(hash_expr), ["repeat_digest"])
    )
    candidates, unique_rows = split_by_bloom_filter(
        rows.selectExpr("*", hash_expr), [(duplicate_hashes, ["repeat_digest"])]
    )
    return unique_rows.drop("repeat_digest").unionByName(
        resolve(candidates.drop("repeat_digest"))
    )


def _find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once.

    Only hot keys are aggregated before the shuffle. Duplicates are rare, so map-side aggregation
    of the other keys would just hold a whole input split in memory.
    """
    repartition_by_key = make_key_partitioner(rows, key)

    def find_duplicates(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*key).count().filter("count > 1").drop("count")

    return apply_with_skew_split(
        rows,
        hot_key_test(rows, key),
        ordinary=lambda subset: find_duplicates(repartition_by_key(subset)),
        hot=find_duplicates,
    )


def drop_rare_copies(rows: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
    """Deduplicate by ``row_id`` like ``drop_copies``, optimized for when duplicates are rare."""
    return apply_to_duplicates(
        rows,
        ["row_id"],
        lambda candidates: measured(drop_copies(candidates)),
        keys_from,
    )
