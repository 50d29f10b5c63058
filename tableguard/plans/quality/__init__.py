"""Data quality jobs that inspect tables without modifying them."""

from tableguard.plans.quality.keys import (
    check_foreign_key,
    check_key_ignoring_case,
    check_primary_key,
    check_unique,
    incident_conflict_groups,
    missing_parent_worklist,
)
from tableguard.plans.quality.profile import (
    approx_heavy_references,
    approx_key_cardinality,
    data_quality_summary,
)
from tableguard.plans.quality.repairs import clamp_end_date
from tableguard.plans.quality.values import (
    check_allowed_values,
    check_date_order,
    check_declared_limits,
    check_denylist,
    check_not_null,
    check_pattern,
    check_range,
    check_range_excluding,
)

__all__ = [
    "approx_heavy_references",
    "approx_key_cardinality",
    "check_allowed_values",
    "check_date_order",
    "check_declared_limits",
    "check_denylist",
    "check_foreign_key",
    "check_key_ignoring_case",
    "check_not_null",
    "check_pattern",
    "check_primary_key",
    "check_range",
    "check_range_excluding",
    "check_unique",
    "clamp_end_date",
    "data_quality_summary",
    "incident_conflict_groups",
    "missing_parent_worklist",
]
