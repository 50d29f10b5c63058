"""Role-based access control for dataset reads and table writes."""

from collections.abc import Iterable
from dataclasses import dataclass

from tableguard.functions.predicates import all_of, any_of, literal, one_of


@dataclass(frozen=True)
class Role:
    """A role's grants, by dataset and table name. Access is denied by default."""

    name: str
    reads: tuple[str, ...] = ()
    inserts: tuple[str, ...] = ()
    updates: tuple[str, ...] = ()
    unrestricted: bool = False

    @property
    def may_write(self) -> str:
        """SQL predicate on a request's ``verb`` and ``target_table``, true if this role permits the write."""
        if self.unrestricted:
            return "true"
        return any_of(
            f"verb = {literal(verb)} AND {one_of('target_table', tables)}"
            for verb, tables in (("insert", self.inserts), ("update", self.updates))
        )


# Tables on which leaders have read, insert and update permissions.
_MANAGED_BY_LEADERS = (
    "operation_ongoing",
    "operation_completed",
    "incident",
    "equipment",
    "equipment_type",
    "agent_equipment",
)

OWNER = Role("owner", unrestricted=True)

LEADER = Role(
    "leader",
    reads=(*_MANAGED_BY_LEADERS, "field_agent", "final_report", "leader_stats"),
    inserts=(*_MANAGED_BY_LEADERS, "final_report"),
    updates=(*_MANAGED_BY_LEADERS, "field_agent"),
)

AGENT = Role(
    "agent",
    reads=("final_report", "leader_names", "operation_history", "historic_incidents"),
    inserts=("final_report",),
)

ROLES = (OWNER, LEADER, AGENT)


def is_authorized(roles: Iterable[Role] = ROLES) -> str:
    """Return a SQL predicate that is true for authorized requests. Null and unknown roles are denied."""
    grants = (
        all_of([f"actor_role = {literal(role.name)}", role.may_write]) for role in roles
    )
    return f"({any_of(grants)} IS TRUE)"
