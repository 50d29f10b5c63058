"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries summary finds every digest that may exceed a given fraction of the rows. These candidates
are counted exactly, and the ids to keep for confirmed hot keys are broadcast, so their duplicates are
resolved map-side. All other digests go through a regular shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.llm.corpus import DOC_ID, SPACES, TEXT, select_kept_documents
from tableguard.operators.joins import lookup
from tableguard.scratch import materialize

# A digest with more than this fraction of the rows is a hot key. The summary has 1 / fraction counters,
# which also bounds the size of every broadcast in this module.
HOT_KEY_FRACTION = 0.001

_DIGEST = f"sha2(regexp_replace({TEXT}, {SPACES}, ''), 256) AS text_sha256"
_RESULT_COLUMNS = (
    "doc_id",
    "keep_id",
    "group_size",
    "doc_id = keep_id AS kept",
    "text_sha256",
)


def find_exact_duplicates(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Group texts that are identical after removing whitespace, and choose one document to keep per group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row. The longest
    original text is kept, with ties broken by smallest id. Null, empty and blank texts form one group, and
    long texts are hashed in full. Duplicate rows are each counted and get the same result. Rows with a null
    id are excluded, other columns are not read, and empty input produces no rows.
    """
    digests = _compute_digests(docs)
    hot_groups = find_hot_groups(digests, hot_key_fraction)
    return _resolve_hot_groups(digests, hot_groups).union(
        _resolve_regular_groups(digests, hot_groups)
    )


def drop_exact_duplicates(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all their columns and one row per id.

    Duplicates in hot groups are filtered by digest during the scan, regardless of their number. The
    remaining duplicates are filtered by id.
    """
    digests = _compute_digests(docs)
    hot_groups = find_hot_groups(digests, hot_key_fraction)
    prefiltered = (
        docs.selectExpr("struct(*) AS doc", _DIGEST)
        .join(F.broadcast(hot_groups), "text_sha256", "left")
        .filter("keep_id IS NULL OR keep_id = doc.doc_id")
        .select("doc.*")
    )
    return select_kept_documents(
        prefiltered,
        _resolve_hot_groups(digests, hot_groups)
        .filter("kept")
        .union(_resolve_regular_groups(digests, hot_groups)),
    )


def find_hot_groups(digests: DataFrame, hot_key_fraction: float) -> DataFrame:
    """Return the id to keep and exact size of each duplicate group exceeding ``hot_key_fraction`` of the rows."""
    # freqItems merges per-partition Misra-Gries summaries, so it may return false positives.
    summary = digests.stat.freqItems(["text_sha256"], hot_key_fraction)
    candidates = summary.selectExpr("explode(text_sha256_freqItems) AS text_sha256")
    groups = _group_by_digest(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
    )
    return materialize(
        groups.filter(
            F.col("group_size") > max(1.0, hot_key_fraction * digests.count())
        )
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.filter("doc_id IS NOT NULL").selectExpr(
            DOC_ID, f"length({TEXT}) AS n_chars", _DIGEST
        )
    )


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(
        F.expr("min(struct(-n_chars, doc_id)).doc_id AS keep_id"),
        F.expr("count(*) AS group_size"),
    )


def _resolve_hot_groups(digests: DataFrame, hot_groups: DataFrame) -> DataFrame:
    return digests.join(F.broadcast(hot_groups), "text_sha256").selectExpr(
        *_RESULT_COLUMNS
    )


def _resolve_regular_groups(digests: DataFrame, hot_groups: DataFrame) -> DataFrame:
    regular_rows = digests.join(F.broadcast(hot_groups), "text_sha256", "left_anti")
    return lookup(
        regular_rows, _group_by_digest(regular_rows), ["text_sha256"], "inner"
    ).selectExpr(*_RESULT_COLUMNS)
