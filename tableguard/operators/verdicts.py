"""Columns that record each row's validation result.

``reasons`` is a comma-separated list of the row's violations in ``kind:subject`` format, such as
``limit:title,orphan:incident``. It is empty for a valid row. ``verdict`` is the kind of the first
reason, or ``accepted``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import concat_matching_names

VERDICT_SCHEMA = (
    "verdict string, reasons string, failed_checks string, repaired boolean"
)

ACCEPTED = "verdict = 'accepted'"
REJECTED = "verdict != 'accepted'"
NO_VIOLATIONS = "reasons = ''"


def add_rejection_reasons(rows: DataFrame, violations: Mapping[str, str]) -> DataFrame:
    """Record every reason in ``violations`` whose SQL condition is true, unless the row already has reasons."""
    reasons_expr = concat_matching_names(violations)
    if "reasons" in rows.columns:
        reasons_expr = f"IF({NO_VIOLATIONS}, {reasons_expr}, reasons)"
    return rows.withColumn("reasons", F.expr(reasons_expr))


def mark_accepted(rows: DataFrame) -> DataFrame:
    """Mark rows that need no validation as accepted, so they can be unioned with rejected rows."""
    return rows.withColumn("verdict", F.lit("accepted"))


def with_verdict(rows: DataFrame) -> DataFrame:
    """Add a ``verdict`` column derived from each row's ``reasons``."""
    return rows.withColumn(
        "verdict",
        F.expr(f"IF({NO_VIOLATIONS}, 'accepted', substring_index(reasons, ':', 1))"),
    )
