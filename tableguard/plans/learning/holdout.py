"""Date-based train/holdout split and metrics reporting shared by the prediction jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tableguard.sources.workspace import Workspace

logger = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2023-01-01"


def dated_before(column: str, cutoff: str) -> str:
    """Return a SQL predicate for records dated before ``cutoff``, which are eligible for training."""
    return f"({column} < DATE '{date.fromisoformat(cutoff)}')"


def report_holdout_metrics(
    workspace: Workspace, result_name: str, metrics: DataFrame
) -> None:
    """Write and log a result's single row of holdout metrics."""
    saved_metrics = workspace.save(f"{result_name}_quality", metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s on held-out records: %s", result_name, saved_metrics.first().asDict()
        )
