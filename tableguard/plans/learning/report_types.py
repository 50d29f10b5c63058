"""Classify a report's type from the text of its entries using naive Bayes.

The model is additive, so a report's score is a sum over its entries. A report's full text is never
collected in one place, and terms are counted and scored before any shuffle.
"""

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.predicates import literal
from tableguard.functions.text import split_words
from tableguard.model.tables import (
    FIELD_REPORT,
    FINAL_REPORT,
    MANAGEMENT_REPORT,
    REPORT_ENTRY,
    REPORT_KEY,
    REPORT_TYPE,
)
from tableguard.operators.joins import lookup
from tableguard.operators.keys import drop_copies, first_per_key
from tableguard.plans.learning.holdout import (
    DEFAULT_CUTOFF,
    dated_before,
    report_holdout_metrics,
)
from tableguard.scratch import staged
from tableguard.sources.workspace import Workspace

# Number of feature hashing buckets. Bounds the size of the broadcast model regardless of vocabulary size.
_NUM_TERM_FEATURES = 2**20


def classify_report_type(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the type of reports that lack a valid one, and of holdout reports dated on or after ``cutoff``.

    A report with no known terms is assigned the majority class.
    """
    workspace = Workspace(spark, data_dir, out)
    reports = first_per_key(workspace.submitted(FINAL_REPORT), REPORT_KEY).selectExpr(
        *REPORT_KEY,
        f"IF({REPORT_TYPE.holds}, report_type = {literal(MANAGEMENT_REPORT)}, NULL) AS is_management",
    )
    is_training = f"is_management IS NOT NULL AND {dated_before('report_date', cutoff)}"
    # Count each term once per entry so that a heavily repeated line cannot dominate the score.
    terms_sql = f"array_distinct(transform({split_words('entry_text')}, word -> pmod(hash(word), {_NUM_TERM_FEATURES}))) AS terms"
    entry_texts = drop_copies(
        workspace.submitted(REPORT_ENTRY), *REPORT_KEY, "entry_text"
    )

    with staged(
        spark,
        lookup(entry_texts, reports, REPORT_KEY, "inner").selectExpr(
            *reports.columns, terms_sql
        ),
    ) as entries:
        occurrences = entries.selectExpr(*reports.columns, "explode(terms) AS term")
        log_likelihood_ratios = (
            occurrences.filter(f"NOT ({is_training})")
            .join(F.broadcast(_term_weights(occurrences.filter(is_training))), "term")
            .groupBy(*REPORT_KEY)
            .agg(F.sum("weight").alias("evidence"))
        )
        log_odds_sql = (
            f"{_prior_log_odds(reports.filter(is_training))} + coalesce(evidence, 0)"
        )
        predictions = workspace.save(
            "report_type_prediction",
            reports.filter(f"NOT ({is_training})")
            .join(log_likelihood_ratios, list(REPORT_KEY), "left")
            .selectExpr(
                *REPORT_KEY,
                "IF(is_management IS NULL, 'unlabelled', 'held_out') AS status",
                f"IF({log_odds_sql} > 0, {literal(MANAGEMENT_REPORT)}, {literal(FIELD_REPORT)}) AS predicted_type",
                "is_management",
            ),
        )
    metrics = predictions.filter("status = 'held_out'").selectExpr(
        "count(*) AS n_reports",
        f"avg(int(is_management = (predicted_type = {literal(MANAGEMENT_REPORT)}))) AS accuracy",
        "greatest(avg(int(is_management)), avg(int(NOT is_management))) AS share_of_commoner_type",
    )
    report_holdout_metrics(workspace, "report_type_prediction", metrics)
    return predictions.drop("is_management")


def _prior_log_odds(reports: DataFrame) -> float:
    n_management, n_field = reports.selectExpr(
        "count_if(is_management)", "count_if(NOT is_management)"
    ).first()
    return log((n_management + 1) / (n_field + 1))


def _term_weights(occurrences: DataFrame) -> DataFrame:
    """Return each term's log likelihood ratio for a management report, with add-one smoothing."""
    term_counts = occurrences.groupBy("term").agg(
        F.expr("count_if(is_management) + 1 AS management"),
        F.expr("count_if(NOT is_management) + 1 AS field"),
    )
    overall_log_ratio = term_counts.agg(
        F.expr("ln(sum(management) / sum(field))")
    ).scalar()
    return term_counts.select(
        "term", (F.expr("ln(management / field)") - overall_log_ratio).alias("weight")
    )
