"""Helpers for writing small tables, given as lists of dicts, in the layout that the jobs read."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tableguard.model.tables import ALL_TABLES, table_named

_CELLS = pa.list_(pa.struct([("col_name", pa.string()), ("col_text", pa.string())]))
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def add_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table. Columns omitted from a row are null."""
    schema = pa.schema(
        [
            (field.name, _ARROW_TYPES.get(field.type, _CELLS))
            for field in table_named(table_name).all_fields
        ]
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name that Spark ignores, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write the given tables, create all others as empty tables, and return the directory path."""
    for spec in ALL_TABLES:
        add_file(data_dir, spec.name, tables.pop(spec.name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def with_row_ids(rows, start=1):
    """Return the rows with consecutive row ids."""
    return [{"row_id": start + index, **row} for index, row in enumerate(rows)]


def cells(**values):
    """Build the text cells of a write request."""
    return [
        {"col_name": name, "col_text": None if value is None else str(value)}
        for name, value in values.items()
    ]
