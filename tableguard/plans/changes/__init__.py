"""Jobs that modify existing tables.

Requests are read from the input directory. Tables are read from the output root if stored there,
and from the input directory otherwise. Jobs are idempotent: each records the requests it has processed,
so a resubmitted request has no effect, regardless of which file, directory or batch it arrives in.
"""

from tableguard.plans.changes.inserts import (
    append_rows,
    audit_incident_inserts,
    conform_schema,
    ingest_batch,
)
from tableguard.plans.changes.payroll import (
    apply_raise,
    raise_payroll_impact,
    salary_history_replay,
)
from tableguard.plans.changes.replay import replay_write_requests
from tableguard.plans.changes.retry import retry_quarantine
from tableguard.plans.changes.spellings import merge_incident_spellings
from tableguard.plans.changes.updates import (
    merge_operation_updates,
    scorecard_after_corrections,
)

__all__ = [
    "append_rows",
    "apply_raise",
    "audit_incident_inserts",
    "conform_schema",
    "ingest_batch",
    "merge_incident_spellings",
    "merge_operation_updates",
    "raise_payroll_impact",
    "replay_write_requests",
    "retry_quarantine",
    "salary_history_replay",
    "scorecard_after_corrections",
]
