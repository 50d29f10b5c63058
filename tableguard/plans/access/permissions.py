"""Authorization of write requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableguard.model.roles import ROLES, Role, is_authorized
from tableguard.model.tables import WRITE_REQUEST
from tableguard.operators.keys import drop_copies
from tableguard.operators.verdicts import add_rejection_reasons, with_verdict
from tableguard.sources.commits import Mode
from tableguard.sources.workspace import Workspace


def write_permission_audit(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    roles: Sequence[Role] = ROLES,
) -> DataFrame:
    """Check write requests against the role grants and return the unauthorized ones.

    Authorized requests are written to the ``write_request`` table under ``out``, ready to be applied.
    Denied requests go to that table's quarantine.
    """
    workspace = Workspace(spark, data_dir, out)
    checked_requests = add_rejection_reasons(
        drop_copies(workspace.submitted(WRITE_REQUEST)),
        {"denied:grant": f"NOT {is_authorized(roles)}"},
    )
    table = workspace.table(WRITE_REQUEST)
    table.write(with_verdict(checked_requests), Mode.LOAD)
    return table.quarantine().select(
        "row_id", "actor", "actor_role", "verb", "target_table"
    )
