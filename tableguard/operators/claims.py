"""First-write-wins conflict resolution across multiple unique keys.

A claim is a row's attempt to reserve its key values. A rejected row reserves none, so each outcome can
depend on earlier ones: given (a, 1), (b, 1) and (b, 2), the second conflicts with the first on 1, which
leaves b available for the third. Rows with no key conflicts are accepted immediately. For the rest,
two strategies give the same result as sequential inserts:

* Accept each pending row that is the earliest on all of its keys. This resolves nearly all rows in
  one or two passes, including hot keys, but shortens a conflict chain by only two rows per pass.
* The earliest pending rows of a connected component depend on no others, so one task can process a
  bounded block of them sequentially, with many components in parallel. This handles long chains.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import any_of
from tableguard.model.spec import Key
from tableguard.operators.components import BLOCK_ROWS
from tableguard.operators.joins import lookup
from tableguard.operators.keys import first_per_key, find_conflict_candidates_any_key
from tableguard.operators.tangles import assign_blocks, assign_connected_components
from tableguard.operators.unions import union_all
from tableguard.scratch import materialize

# A pass that leaves more than this fraction of its rows unresolved indicates long conflict chains.
_STALL_THRESHOLD = 0.75


def find_rejected_claims(
    claims_df: DataFrame, keys: Sequence[Key], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the claims that would violate a unique key if inserted sequentially in ``row_id`` order.

    ``claims_df`` contains ``row_id`` and the key columns, all non-null. Duplicate deliveries count once.
    Returns ``row_id`` and ``lost``, an array flagging each key already used by an earlier accepted row.
    """
    candidates_df = find_conflict_candidates_any_key(claims_df, keys)
    accepted_df = _find_accepted_claims(candidates_df, keys, block_rows)
    for index, key in enumerate(keys):
        candidates_df = lookup(
            candidates_df,
            accepted_df.selectExpr(*key, f"row_id AS holder_{index}"),
            key,
        )
    conflicts = [f"(holder_{index} < row_id) IS TRUE" for index in range(len(keys))]
    return candidates_df.filter(any_of(conflicts)).selectExpr(
        "row_id", f"array({', '.join(conflicts)}) AS lost"
    )


def _find_accepted_claims(
    claims_df: DataFrame, keys: Sequence[Key], block_rows: int
) -> DataFrame:
    accepted_dfs: list[DataFrame] = []
    columns = claims_df.columns
    n_pending = claims_df.count()
    while n_pending > block_rows:
        accepted_dfs.append(materialize(_find_earliest_on_all_keys(claims_df, keys)))
        claims_df = materialize(
            _drop_resolved_claims(claims_df, accepted_dfs[-1], keys)
        )
        n_before, n_pending = n_pending, claims_df.count()
        if n_pending > max(block_rows, _STALL_THRESHOLD * n_before):
            return union_all(
                [*accepted_dfs, *_resolve_in_passes(claims_df, keys, block_rows)]
            ).select(*columns)

    # The count above guarantees that the remaining rows fit in one block.
    last_block_df = claims_df.coalesce(1).withColumn("block", F.lit(0))
    return union_all(
        [
            *accepted_dfs,
            materialize(_resolve_blocks(last_block_df, keys).select(*columns)),
        ]
    )


def _resolve_in_passes(
    claims_df: DataFrame, keys: Sequence[Key], block_rows: int
) -> list[DataFrame]:
    """Return accepted claims per pass. Each pass reads its own claims plus earlier accepted ones whose keys recur."""
    blocks_df = scheduled_df = assign_blocks(
        assign_connected_components(claims_df, keys, block_rows), block_rows
    )
    last_pass_cols = [f"last_pass_{index}" for index in range(len(keys))]
    for key, column in zip(keys, last_pass_cols):
        scheduled_df = lookup(
            scheduled_df,
            blocks_df.groupBy(*key).agg(F.max("pass_no").alias(column)),
            key,
        )
    scheduled_df = materialize(scheduled_df.sortWithinPartitions("pass_no"))

    accepted_dfs = []
    carryover_df = scheduled_df.limit(0)
    for pass_no in range(scheduled_df.agg(F.max("pass_no")).first()[0] + 1):
        accepted_dfs.append(
            materialize(
                _resolve_blocks(
                    _drop_resolved_claims(
                        scheduled_df.filter(f"pass_no = {pass_no}"), carryover_df, keys
                    ),
                    keys,
                )
            )
        )
        carryover_df = materialize(
            union_all([carryover_df, accepted_dfs[-1]]).filter(
                any_of(f"{column} > {pass_no}" for column in last_pass_cols)
            )
        )
    return accepted_dfs


def _find_earliest_on_all_keys(claims_df: DataFrame, keys: Sequence[Key]) -> DataFrame:
    accepted_df = first_per_key(claims_df, keys[0])
    for key in keys[1:]:
        earliest_df = claims_df.groupBy(*key).agg(F.min("row_id").alias("row_id"))
        accepted_df = accepted_df.join(earliest_df, "row_id", "left_semi")
    return accepted_df


def _drop_resolved_claims(
    claims_df: DataFrame, accepted_df: DataFrame, keys: Sequence[Key]
) -> DataFrame:
    """Drop accepted claims and any claims that conflict with them."""
    return reduce(
        lambda acc, key: lookup(acc, accepted_df.select(*key), key, "left_anti"),
        keys,
        claims_df,
    )


def _resolve_blocks(claims_df: DataFrame, keys: Sequence[Key]) -> DataFrame:
    def resolve_block(block):
        block = block.sort_by("row_id")
        key_values = [
            zip(*(block[column].to_pylist() for column in key)) for key in keys
        ]
        reserved_keys: set[tuple] = set()
        accepted_mask = []
        for claim in zip(*key_values):
            claim_keys = set(enumerate(claim))
            accepted_mask.append(reserved_keys.isdisjoint(claim_keys))
            if accepted_mask[-1]:
                reserved_keys |= claim_keys
        return block.filter(accepted_mask)

    return claims_df.groupBy("block").applyInArrow(resolve_block, claims_df.schema)
