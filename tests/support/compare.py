"""Order-insensitive comparison of Spark results against DuckDB results and literal rows."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb

from tableguard.crosscheck import build_sql
from tableguard.model.tables import ALL_TABLES


def query_duckdb(data_dir, sql):
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for spec in ALL_TABLES:
            path = Path(data_dir) / f"{spec.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(spec.name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(df, *columns):
    """Collect a DataFrame into a Counter of row tuples, optionally selecting ``columns`` first."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def collect_as_map(df, key_expr, value_expr):
    """Collect key and value expressions into a dict, asserting that the keys are unique."""
    pairs = df.selectExpr(key_expr, value_expr).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def assert_matches_sql(actual, data_dir, query_name):
    """Assert that an Arrow table has the same columns, types and rows as the named query run in DuckDB."""
    expected = query_duckdb(data_dir, build_sql(query_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = Counter(to_tuples(actual))
    expected_rows = Counter(to_tuples(expected))
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert unexpected == missing == []


@contextmanager
def settings(spark, values):
    """Override Spark session config within a ``with`` block and restore it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
