"""Streaming aggregations. Each micro-batch upserts only the groups that changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.dates import exceeds_weeks
from tableguard.functions.predicates import any_null
from tableguard.model.spec import Key
from tableguard.model.tables import (
    AGENT_KEY,
    CODE_NAME,
    DATE_ORDER,
    MAX_OPERATION_WEEKS,
    OBSERVATION,
    OPERATION_COMPLETED,
)
from tableguard.plans.reports.incidents import summarize_grades
from tableguard.plans.reports.scorecards import score_agents
from tableguard.sources.commits import Mode
from tableguard.sources.files import stream_table
from tableguard.sources.workspace import Workspace
from tableguard.streaming.runner import (
    BATCH_BYTES,
    make_table_handler,
    deduplicate_stream,
    run_stream,
)

_ROW_RULES = {
    "null_key": any_null(OPERATION_COMPLETED.key),
    "bad_code": CODE_NAME.fails,
    "bad_dates": DATE_ORDER.fails,
    "too_long": exceeds_weeks("start_date", "end_date", MAX_OPERATION_WEEKS, "elapsed"),
}


def stream_agent_scorecard(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update the per-agent scorecard as completed operations arrive, deduplicating redelivered rows."""
    operations_df = stream_table(spark, data_dir, OPERATION_COMPLETED, batch_bytes)
    scorecard_df = score_agents(
        deduplicate_stream(
            operations_df.select("row_id", *AGENT_KEY, "code_name", "success")
        )
    )
    return _maintain_totals(
        Workspace(spark, data_dir, out),
        "live_scorecard",
        scorecard_df,
        AGENT_KEY,
        every,
    )


def stream_incident_mean_grade(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the mean observation grade per incident, including late-arriving observations."""
    grades_df = summarize_grades(
        deduplicate_stream(stream_table(spark, data_dir, OBSERVATION, batch_bytes))
    ).drop("n_graded")
    return _maintain_totals(
        Workspace(spark, data_dir, out),
        "live_mean_grade",
        grades_df,
        ("incident_no",),
        every,
    )


def stream_daily_violations(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count daily violations of each row-level rule in completed operations; late rows count toward their entry date."""
    flags_df = stream_table(
        spark, data_dir, OPERATION_COMPLETED, batch_bytes
    ).selectExpr(
        "row_id",
        "CAST(entered_at AS DATE) AS entry_day",
        *(f"{condition} AS {rule}" for rule, condition in _ROW_RULES.items()),
    )
    counts_df = (
        deduplicate_stream(flags_df)
        .groupBy("entry_day")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(rule).alias(f"n_{rule}") for rule in _ROW_RULES),
        )
    )
    return _maintain_totals(
        Workspace(spark, data_dir, out),
        "daily_violations",
        counts_df,
        ("entry_day",),
        every,
    )


def _maintain_totals(
    space: Workspace, name: str, aggregates_df: DataFrame, key: Key, every: str | None
) -> DataFrame:
    table = space.derived(name, aggregates_df, key)
    run_stream(
        space, name, aggregates_df, make_table_handler(table, Mode.UPSERT), every
    )
    return table.read()
