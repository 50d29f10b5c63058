"""Jobs that load raw submissions into stored tables."""

from tableguard.plans.loading.late_parents import late_parent_retry
from tableguard.plans.loading.rebuild import rebuild_dataset, rebuild_dataset_strict
from tableguard.plans.loading.reviews import load_warnings, rejected_parent_impact
from tableguard.plans.loading.subjects import (
    load_equipment,
    load_final_reports,
    load_incidents,
    load_operations,
    load_staff,
)

__all__ = [
    "late_parent_retry",
    "load_equipment",
    "load_final_reports",
    "load_incidents",
    "load_operations",
    "load_staff",
    "load_warnings",
    "rebuild_dataset",
    "rebuild_dataset_strict",
    "rejected_parent_impact",
]
