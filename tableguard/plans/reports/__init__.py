"""Jobs that derive statistics and summaries."""

from tableguard.plans.reports.equipment import (
    agent_equipment_detail,
    equipment_double_booking,
    equipment_type_scorecard,
    favourite_equipment_usage,
)
from tableguard.plans.reports.final_reports import (
    report_counts,
    reports_before_operations,
)
from tableguard.plans.reports.incidents import incident_dossier, incident_mean_grade
from tableguard.plans.reports.operations import (
    all_operations,
    approx_duration_quantiles,
    normalize_operations,
    operation_agent_bridge,
    operation_item_bridge,
    operations_in_both_states,
    weekly_operation_summary,
)
from tableguard.plans.reports.scorecards import (
    agent_pair_scorecard,
    agent_scorecard,
    agent_scorecard_full_key,
)
from tableguard.plans.reports.staff import (
    agent_operation_stats,
    approx_leader_reach,
    leader_operation_stats,
)

__all__ = [
    "agent_equipment_detail",
    "agent_operation_stats",
    "agent_pair_scorecard",
    "agent_scorecard",
    "agent_scorecard_full_key",
    "all_operations",
    "approx_duration_quantiles",
    "approx_leader_reach",
    "equipment_double_booking",
    "equipment_type_scorecard",
    "favourite_equipment_usage",
    "incident_dossier",
    "incident_mean_grade",
    "leader_operation_stats",
    "normalize_operations",
    "operation_agent_bridge",
    "operation_item_bridge",
    "operations_in_both_states",
    "report_counts",
    "reports_before_operations",
    "weekly_operation_summary",
]
