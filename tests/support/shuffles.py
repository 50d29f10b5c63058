"""Helpers for counting the rows a job shuffles, using the statistics in its executed plans."""

import re
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.support.compare import settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_metrics(df):
    """Return the output columns and row count of each shuffle stage of an already collected DataFrame."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    outputs = dict(
        re.findall(r"\((\d+)\) ShuffleQueryStage\nOutput \[\d+\]: (.*)", plan)
    )
    stages = re.findall(
        r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([^)]+)\)", plan
    )
    return [
        (set(re.findall(r"(\w+)#", outputs.get(stage, ""))), float(n_rows))
        for stage, n_rows in stages
    ]


def run_without_broadcasts(spark, job, *columns):
    """Run a job with automatic broadcast joins disabled.

    Returns its result and the total row count of shuffles containing all the given columns, including Parquet writes.
    """
    shuffles = []
    original_write = DataFrameWriter.parquet

    def collect_and_record(df):
        result = df.toArrow()
        shuffles.extend(get_shuffle_metrics(df))
        return result

    def record_and_write(writer, *args, **options):
        collect_and_record(writer._df)
        original_write(writer, *args, **options)

    with settings(spark, NO_BROADCASTS), patch.object(
        DataFrameWriter, "parquet", record_and_write
    ):
        result = collect_and_record(job())
    assert shuffles
    return result, sum(
        n_rows
        for shuffled_columns, n_rows in shuffles
        if shuffled_columns.issuperset(columns)
    )
