"""Predict each operation's success probability with logistic regression on its type, leader and crew."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.text import normalize_text
from tableguard.model.tables import AGENT_KEY, FIELD_AGENT, LEADER_KEY, OPERATION_KEY
from tableguard.operators.joins import lookup
from tableguard.operators.keys import first_per_key
from tableguard.plans.learning.holdout import (
    DEFAULT_CUTOFF,
    dated_before,
    report_holdout_metrics,
)
from tableguard.plans.operation_rows import IS_COMPLETED, read_operations
from tableguard.scratch import staged
from tableguard.sources.workspace import Workspace

_FEATURE_COLUMNS = ("kind", "leader", "levels")
_NUM_HASHED_FEATURES = 2**13
# L2 penalty, in number of operations. Keeps the coefficients of leaders with little history near zero.
_PRIOR_STRENGTH = 3.0
_SCORE_BINS = 10_000


def predict_operation_success(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score the ongoing operations, and the completed ones that started on or after ``cutoff``.

    Features are limited to what is known when an operation starts: its type, its leader, and the share of
    its registered crew at each competence level, including rare levels. Its own outcome and end date are not used.
    """
    workspace = Workspace(spark, data_dir, out)
    in_training = f"{IS_COMPLETED} AND {dated_before('start_date', cutoff)}"
    with staged(
        spark,
        _describe(read_operations(spark, data_dir), workspace.submitted(FIELD_AGENT)),
    ) as operations:
        train_df = operations.filter(f"{in_training} AND label IS NOT NULL")
        scored_df = _fit_and_score(train_df, operations.filter(f"NOT ({in_training})"))
        predictions = workspace.save(
            "success_prediction",
            scored_df.select(*OPERATION_KEY, "status", "p_success", "label"),
        )
    report_holdout_metrics(
        workspace,
        "success_prediction",
        evaluate_predictions(predictions.filter("label IS NOT NULL")),
    )
    return predictions.drop("label")


def _describe(operation_rows: DataFrame, agents: DataFrame) -> DataFrame:
    """Return one row per operation with its status, label and raw features. Completed rows override ongoing ones."""
    agent_levels = first_per_key(agents, AGENT_KEY).selectExpr(
        *AGENT_KEY, f"xxhash64({normalize_text('competence')}) AS level"
    )
    crew_members = operation_rows.groupBy(*OPERATION_KEY, "status", *AGENT_KEY).agg(
        F.expr("min(success) FILTER (WHERE success IN (0, 1)) AS label"),
        F.expr(f"min_by(xxhash64({', '.join(LEADER_KEY)}), row_id) AS leader"),
        F.expr("min(row_id) AS row_id"),
    )

    def prefer_completed(agg_expr: str) -> str:
        return f"IF(bool_or({IS_COMPLETED}), {agg_expr} FILTER (WHERE {IS_COMPLETED}), {agg_expr})"

    # Only registered agents have a level, so each collected list is bounded by the size of the agent table.
    return (
        lookup(crew_members, agent_levels, AGENT_KEY)
        .groupBy(*OPERATION_KEY)
        .agg(
            F.expr(f"{prefer_completed('min(status)')} AS status"),
            F.expr(f"{prefer_completed('min(label)')} AS label"),
            F.expr(f"{prefer_completed('min_by(leader, row_id)')} AS leader"),
            F.expr(f"sort_array({prefer_completed('collect_list(level)')}) AS levels"),
        )
        .selectExpr("*", f"{normalize_text('operation_type')} AS kind")
    )


def _with_features(operations: DataFrame) -> DataFrame:
    transformers = (
        FeatureHasher(
            inputCols=["kind", "leader"],
            categoricalCols=["leader"],
            outputCol="setting",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        HashingTF(
            inputCol="levels", outputCol="heads", numFeatures=_NUM_HASHED_FEATURES
        ),
        Normalizer(inputCol="heads", outputCol="shares", p=1.0),
        VectorAssembler(inputCols=["setting", "shares"], outputCol="features"),
    )
    return reduce(
        lambda df, transformer: transformer.transform(df), transformers, operations
    )


def _fit_and_score(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and score ``inference_df``.

    Operations with the same features and label are collapsed into one weighted training row.
    """
    n_operations, n_successful = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_successful in (0, n_operations):
        return inference_df.withColumn(
            "p_success", F.lit((n_successful + 1) / (n_operations + 2))
        )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / n_operations,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(
        _with_features(train_df.groupBy(*_FEATURE_COLUMNS, "label").count())
    )
    probability = vector_to_array(F.col("probability"))[1]
    # Round to four decimals to hide floating-point noise caused by gradient summation order.
    return model.transform(_with_features(inference_df)).withColumn(
        "p_success", F.round(probability, 4)
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve and the Brier score of ``p_success`` against ``label``.

    Scores are binned first, so only the bins need to be sorted.
    """
    bins = predictions.groupBy(F.expr(f"floor(p_success * {_SCORE_BINS}) AS bin")).agg(
        F.expr("double(count_if(label = 1)) AS won"),
        F.expr("double(count_if(label = 0)) AS lost"),
        F.expr("sum(pow(p_success - label, 2)) AS squared_error"),
    )
    return bins.selectExpr(
        "*", "sum(lost) OVER (ORDER BY bin) - lost / 2 AS outranked"
    ).selectExpr(
        "coalesce(bigint(sum(won + lost)), 0) AS n_operations",
        "try_divide(sum(won * outranked), sum(won) * sum(lost)) AS area_under_roc",
        "sum(squared_error) / sum(won + lost) AS brier_score",
    )
