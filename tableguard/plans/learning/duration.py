"""Predict an operation's duration as the median for its type, scaled by a crew size factor.

Medians minimise the absolute error and are robust to end dates that are off by months, which
would skew a least-squares fit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.text import normalize_text
from tableguard.model.tables import AGENT_KEY, MAX_OPERATION_WEEKS, OPERATION_KEY
from tableguard.operators.joins import lookup
from tableguard.plans.learning.holdout import (
    DEFAULT_CUTOFF,
    dated_before,
    report_holdout_metrics,
)
from tableguard.plans.operation_rows import (
    IS_COMPLETED,
    keep_latest_status,
    read_operations,
)
from tableguard.scratch import staged
from tableguard.sources.workspace import Workspace

_MAX_DURATION_DAYS = 365
_USABLE = f"{IS_COMPLETED} AND days BETWEEN 1 AND {_MAX_DURATION_DAYS}"
# Number of operations at which the median for a type or crew size has the same weight as the prior.
_TYPE_PRIOR, _CREW_PRIOR = 2, 30


def predict_operation_duration(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict duration in days for ongoing operations with no end date and completed ones started since ``cutoff``.

    Falls back to the five-week cap when there is no training data.
    """
    workspace = Workspace(spark, data_dir, out)
    is_before_cutoff = dated_before("start_date", cutoff)
    with staged(spark, _describe(read_operations(spark, data_dir))) as operations:
        training = operations.filter(f"{_USABLE} AND {is_before_cutoff}")
        global_median = training.selectExpr(
            f"coalesce(median(days), {7 * MAX_OPERATION_WEEKS})"
        ).first()[0]

        # Exact medians keep a count per distinct value, which is affordable because cardinality is bounded.
        type_medians = training.groupBy("kind").agg(
            F.expr(_smoothed_median_sql("days", global_median, _TYPE_PRIOR)).alias(
                "type_days"
            )
        )
        crew_factors = (
            lookup(training, type_medians, ["kind"])
            .groupBy("crew")
            .agg(
                F.expr(
                    _smoothed_median_sql("ceil(days / type_days, 2)", 1, _CREW_PRIOR)
                ).alias("crew_factor")
            )
        )

        to_predict = operations.filter(
            f"IF({IS_COMPLETED}, NOT {is_before_cutoff}, days IS NULL)"
        )
        estimate_sql = (
            f"coalesce(type_days, {global_median}) * coalesce(crew_factor, 1)"
        )
        predictions = workspace.save(
            "duration_prediction",
            lookup(
                lookup(to_predict, type_medians, ["kind"]), crew_factors, ["crew"]
            ).selectExpr(
                *OPERATION_KEY,
                "status",
                f"greatest(1, least({_MAX_DURATION_DAYS}, {estimate_sql})) AS predicted_days",
                "days",
            ),
        )
    metrics = predictions.filter(_USABLE).selectExpr(
        "count(*) AS n_operations",
        "avg(abs(days - predicted_days)) AS mean_absolute_error",
        f"avg(abs(days - double({global_median}))) AS error_of_overall_median",
    )
    report_holdout_metrics(workspace, "duration_prediction", metrics)
    return predictions.drop("days")


def _describe(df: DataFrame) -> DataFrame:
    """Return each operation's status, type, crew size and duration. Completed rows override ongoing ones."""
    versions = df.groupBy(*OPERATION_KEY, "status").agg(
        F.expr("datediff(max(end_date), start_date) AS days"),
        F.count_distinct(*AGENT_KEY).alias("crew"),
    )
    return keep_latest_status(versions).selectExpr(
        "*", f"{normalize_text('operation_type')} AS kind"
    )


def _smoothed_median_sql(value_sql: str, prior: float, prior_weight: int) -> str:
    """Return a SQL aggregate for the median of a positive value, shrunk towards ``prior`` for small groups."""
    return f"{prior} * pow(median({value_sql}) / {prior}, count(*) / (count(*) + {prior_weight}))"
