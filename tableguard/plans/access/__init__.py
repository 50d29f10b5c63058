"""Jobs that build role-specific datasets and authorize write requests.

These jobs filter data but are not a security boundary. Read access is enforced by storage
permissions on the published directories.
"""

from tableguard.plans.access.own_rows import own_equipment_rows, own_operations_view
from tableguard.plans.access.permissions import write_permission_audit
from tableguard.plans.access.publishing import publish_agent_role, publish_leader_role
from tableguard.plans.access.views import (
    historic_incidents,
    historic_incidents_distinct,
    leader_names_view,
    leader_stats_view,
    operation_history_view,
)

__all__ = [
    "historic_incidents",
    "historic_incidents_distinct",
    "leader_names_view",
    "leader_stats_view",
    "operation_history_view",
    "own_equipment_rows",
    "own_operations_view",
    "publish_agent_role",
    "publish_leader_role",
    "write_permission_audit",
]
