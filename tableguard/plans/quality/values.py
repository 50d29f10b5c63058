"""Row-level checks. Each takes its rules from the model and scans a table once."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tableguard.model.rules import (
    AllowedValues,
    Check,
    DateOrder,
    Denylist,
    Pattern,
    Range,
    RangeExcluding,
)
from tableguard.model.spec import TableSpec
from tableguard.model.tables import DATE_ORDER, MODEL, OPERATION_TABLES, STAFF_TABLES
from tableguard.operators.checks import (
    ColumnCheck,
    find_failing_rows,
    find_failing_values,
)
from tableguard.operators.unions import union_table_results
from tableguard.sources.files import read_table


def check_declared_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings and integers that exceed their column's declared limit, and report the length or value."""

    def build_checks(spec: TableSpec) -> list[ColumnCheck]:
        return [
            ColumnCheck(
                field.name,
                field.over_limit,
                {"measured": f"CAST({field.measure} AS BIGINT)"},
            )
            for field in spec.limited_fields
        ]

    return _failing_values(spark, data_dir, MODEL, build_checks)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns outside the primary key. Empty strings are not treated as null."""

    def build_checks(spec: TableSpec) -> list[ColumnCheck]:
        return [ColumnCheck(column, f"{column} IS NULL") for column in spec.required]

    return _failing_values(spark, data_dir, MODEL, build_checks)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range salaries, ordinals and counters, and report which bound each violates."""

    def build_check(rule: Range) -> ColumnCheck:
        violated_bound = f"IF({rule.column} < {rule.low}, 'low', 'high')"
        return ColumnCheck(
            rule.column,
            rule.fails,
            {"bad_value": f"CAST({rule.column} AS BIGINT)", "side": violated_bound},
        )

    return _failing_values(
        spark,
        data_dir,
        MODEL,
        lambda spec: [build_check(rule) for rule in spec.checks_of(Range)],
    )


def check_range_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range or excluded staff numbers in the staff and operation tables."""
    rules = [rule for spec in STAFF_TABLES for rule in spec.checks_of(RangeExcluding)]

    def build_checks(spec: TableSpec) -> list[ColumnCheck]:
        return [
            ColumnCheck(rule.column, rule.fails, {"bad_value": rule.column})
            for rule in rules
            if rule.column in spec.declared
        ]

    return _failing_values(
        spark, data_dir, (*STAFF_TABLES, *OPERATION_TABLES), build_checks
    )


def check_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staff whose combination of first and last name is on the denylist."""
    return _failing_rows(spark, data_dir, Denylist, "first_name", "last_name")


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code names that are not exactly one letter A-Z and two digits."""
    return _failing_rows(spark, data_dir, Pattern, "code_name")


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose type does not exactly match one of the two allowed values."""
    return _failing_rows(
        spark, data_dir, AllowedValues, "report_date", "title", "report_type"
    ).drop("table_name")


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations that don't end after they start, comparing either full dates or only day and year."""
    rules = [
        DateOrder(mode, DATE_ORDER.start, DATE_ORDER.end, mode)
        for mode in ("calendar", "day_year")
    ]
    columns = (
        "start_date",
        "end_date",
        *(f"{rule.fails} AS fails_{rule.name}" for rule in rules),
    )
    return union_table_results(
        OPERATION_TABLES,
        lambda spec: find_failing_rows(
            read_table(spark, data_dir, spec), rules, *columns
        ),
    )


def _failing_rows(
    spark: SparkSession, data_dir: str, check_type: type[Check], *columns: str
) -> DataFrame:
    return union_table_results(
        [spec for spec in MODEL if spec.checks_of(check_type)],
        lambda spec: find_failing_rows(
            read_table(spark, data_dir, spec), spec.checks_of(check_type), *columns
        ),
    )


def _failing_values(
    spark: SparkSession,
    data_dir: str,
    specs: Iterable[TableSpec],
    build_checks: Callable[[TableSpec], list[ColumnCheck]],
) -> DataFrame:
    return union_table_results(
        filter(build_checks, specs),
        lambda spec: find_failing_values(
            read_table(spark, data_dir, spec), build_checks(spec)
        ),
    )
