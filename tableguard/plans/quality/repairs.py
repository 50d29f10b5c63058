"""Preview how the duration cap affects operation end dates."""

from pyspark.sql import DataFrame, SparkSession

from tableguard.functions.dates import capped_end, sunday_week
from tableguard.model.tables import MAX_OPERATION_WEEKS, OPERATION_TABLES
from tableguard.operators.keys import drop_copies
from tableguard.operators.unions import union_table_results
from tableguard.sources.files import read_table


def clamp_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each operation's end date both by week numbers and by elapsed days, to compare the two."""
    dates = union_table_results(
        OPERATION_TABLES,
        lambda spec: drop_copies(
            read_table(spark, data_dir, spec), "start_date", "end_date"
        ),
    )
    return dates.selectExpr(
        "table_name",
        "row_id",
        f"{sunday_week('start_date')} AS start_week",
        f"{sunday_week('end_date')} AS end_week",
        f"{capped_end('start_date', 'end_date', MAX_OPERATION_WEEKS, 'week_number')} AS end_by_week",
        f"{capped_end('start_date', 'end_date', MAX_OPERATION_WEEKS, 'elapsed')} AS end_by_days",
    )
