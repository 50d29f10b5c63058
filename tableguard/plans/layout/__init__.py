"""Jobs that scan, sort and cluster entire tables."""

from tableguard.plans.layout.clustering import (
    clustered_incident_lookup,
    clustered_write_operations,
)
from tableguard.plans.layout.listings import (
    agents_by_competence,
    operations_by_end_date,
    table_scan,
)

__all__ = [
    "agents_by_competence",
    "clustered_incident_lookup",
    "clustered_write_operations",
    "operations_by_end_date",
    "table_scan",
]
