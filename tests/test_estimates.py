"""Compare the estimates of the sketch-based jobs with exact counts."""

import pytest

from tableguard.crosscheck import build_sql
from tableguard.model.tables import MODEL
from tableguard.plans import quality, reports
from tests.support.compare import collect_as_map, query_duckdb, to_tuples


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_key_cardinality(spark, data_dir):
    estimates_df = quality.approx_key_cardinality(spark, data_dir)
    actual = collect_as_map(
        estimates_df, "table_name", "struct(n_rows, n_keyed, approx_keys)"
    )
    assert len(actual) == len(MODEL)
    for spec in MODEL:
        key_expr = " || '|' || ".join(spec.key)
        exact_sql = f"SELECT count(*), count({key_expr}), count(DISTINCT {key_expr}) FROM {spec.name}"
        ((n_rows, n_keyed, n_keys),) = to_tuples(query_duckdb(data_dir, exact_sql))
        assert actual[spec.name] == (
            n_rows,
            n_keyed,
            pytest.approx(n_keys, rel=0.05, abs=2 if n_keys else 0),
        )


def test_leader_reach(spark, data_dir):
    exact_sql = f"""
        SELECT leader_letter, leader_no, count(*), count(DISTINCT operation) FILTER (in_operation),
               count(DISTINCT incident_name), count(DISTINCT item)
        FROM ({build_sql("operation_rows")}) WHERE leader_letter || leader_no IS NOT NULL GROUP BY ALL
    """
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.1, abs=2)
        for row in to_tuples(query_duckdb(data_dir, exact_sql))
    }
    assert {
        row[:3]: row[3:]
        for row in reports.approx_leader_reach(spark, data_dir).collect()
    } == expected


def test_duration_quantiles(spark, data_dir):
    exact_sql = """
        SELECT operation_type, list(end_date - start_date) FROM operation_completed
        WHERE end_date > start_date AND operation_type IS NOT NULL GROUP BY ALL
    """
    durations_by_type = dict(to_tuples(query_duckdb(data_dir, exact_sql)))
    for row in reports.approx_duration_quantiles(spark, data_dir).collect():
        durations = durations_by_type.pop(row.operation_type)
        assert (row.n_rows, row.n_over_cap) == (
            len(durations),
            sum(days > 35 for days in durations),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in durations
            assert (
                sum(days < estimate for days in durations) / len(durations)
                <= quantile + 0.005
            )
            assert (
                sum(days <= estimate for days in durations) / len(durations)
                >= quantile - 0.005
            )
    assert not durations_by_type


def test_foreign_key_heavy_hitters(spark, data_dir):
    exact_sql = """
        SELECT kind, key, count(*) / (SELECT count(*) FROM operation_completed), count(*)
        FROM (
            SELECT unnest(['incident', 'item', 'agent', 'leader']) AS kind,
                   unnest([incident_name, item_name || '/' || item_no, agent_letter || '/' || agent_no,
                           leader_letter || '/' || leader_no]) AS key
            FROM operation_completed
        ) WHERE key IS NOT NULL GROUP BY kind, key
    """
    estimates = collect_as_map(
        quality.approx_heavy_references(spark, data_dir),
        "struct(ref_kind, ref_key)",
        "approx_rows",
    )
    for kind, key, share, n_rows in to_tuples(query_duckdb(data_dir, exact_sql)):
        estimate = estimates.pop((kind, key), None)
        if estimate is None:
            assert share < 0.01
        else:
            assert share >= 0.005 and abs(estimate - n_rows) <= 0.005 * n_rows / share
    assert not estimates
