"""Tests for physical plan structure and for behaviour when tables are too large to broadcast."""

import re
from inspect import signature

import pytest

from tableguard.jobs import JOBS
from tableguard.model.tables import MODEL, OPERATION_COMPLETED, OPERATION_KEY
from tableguard.operators.joins import distinct_keys, lookup, with_match, without_match
from tableguard.operators.keys import drop_copies, first_per_key
from tableguard.operators.skew import hot_key_test
from tableguard.operators.validation import judge
from tableguard.plans import quality, reports
from tableguard.sources.files import read_table
from tests.support.compare import assert_matches_sql, settings
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables

# Lower the thresholds so Spark plans small inputs as if they were large tables.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write the messy tables with two hot keys: one shared by many distinct rows, the other by exact duplicates."""
    tables = generate_messy_tables(seed=3)
    rows = tables["operation_completed"]
    hot_key_row, duplicate_row = [
        row for row in rows if None not in row.values() and row["agent_no"] == 7
    ][:2]
    rows += [
        hot_key_row | {"row_id": n, "success": 200 if n < 5 else n % 2}
        for n in range(25_000)
    ]
    rows += [duplicate_row] * 25_000
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS.items() if "out" not in signature(job).parameters],
)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(
    spark, messy_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, messy_dir))
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "name",
    ["table_scan", "all_operations", "operation_history_view", "leader_stats_view"],
)
def test_map_only_jobs_do_not_shuffle(spark, messy_dir, plan_of, name):
    assert "Exchange" not in plan_of(JOBS[name](spark, messy_dir))


def test_scorecard_prunes_columns_and_pushes_down_filters(spark, messy_dir, plan_of):
    plan = plan_of(reports.agent_scorecard(spark, messy_dir), "formatted")
    assert (
        "ReadSchema: struct<code_name:string,success:int,agent_letter:string,agent_no:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(agent_no)]" in plan


def test_range_checks_are_pushed_down(spark, messy_dir, plan_of):
    plan = plan_of(quality.check_range(spark, messy_dir), "formatted")
    assert "Or(LessThan(salary,12000),GreaterThan(salary,25000))" in plan


def test_deduplication_applies_partial_group_limit_before_shuffle(
    spark, messy_dir, plan_of
):
    df = read_table(spark, messy_dir, OPERATION_COMPLETED)
    for deduplicated_df in (
        drop_copies(df),
        first_per_key(df, OPERATION_KEY).filter("success = 1"),
    ):
        pre_shuffle_plan = plan_of(deduplicated_df).partition("Exchange")[2]
        assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


@pytest.mark.parametrize("join", [lookup, with_match, without_match])
def test_hot_join_key_triggers_skew_join_optimization(spark, plan_of, join):
    df = spark.range(0, 100_000, 1, 8).selectExpr("id", "IF(id % 10 < 9, 0, id) AS k")
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = join(
            df,
            spark.range(5000).selectExpr("id % 1000 AS k").groupBy("k").count(),
            ["k"],
        )
        joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_skew_detection_flags_only_hot_keys(spark, skewed_dir, messy_dir):
    skewed_df, balanced_df = (
        read_table(spark, data_dir, OPERATION_COMPLETED)
        for data_dir in (skewed_dir, messy_dir)
    )
    assert hot_key_test(balanced_df, OPERATION_COMPLETED.key) is None
    assert (
        50_000
        < skewed_df.filter(hot_key_test(skewed_df, OPERATION_COMPLETED.key)).count()
        < 50_020
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_operations",
        "data_quality_summary",
        "normalize_operations",
        "agent_pair_scorecard",
        "incident_dossier",
    ],
)
def test_results_match_sql_with_hot_keys_and_auto_broadcast_disabled(
    spark, skewed_dir, name
):
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert_matches_sql(JOBS[name](spark, skewed_dir).toArrow(), skewed_dir, name)


def test_quality_summary_final_plan_scans_each_table_once(spark, messy_dir, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(quality.data_quality_summary(spark, messy_dir))
    assert [plan.count(f"/{spec.name}.parquet") for spec in MODEL] == [1] * len(MODEL)
    assert plan.count("Exchange hashpartitioning") == 2


def test_validation_shuffles_full_rows_once_when_parent_exceeds_broadcast_threshold(
    spark, sample_dir, plan_of
):
    spec = OPERATION_COMPLETED
    df = read_table(spark, sample_dir, spec)
    parents = {
        parent.name: distinct_keys(read_table(spark, sample_dir, parent), parent.key)
        for parent in spec.parents
    }
    expected = set(judge(df, spec, parents).collect())
    parents["incident"] = parents["incident"].union(
        spark.range(100_000).selectExpr("string(id)")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        validated_df = judge(df, spec, parents)
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\((key_digest|_w0|xxhash64)",
                    plan_of(validated_df),
                )
            )
            == 1
        )
        assert set(validated_df.collect()) == expected
