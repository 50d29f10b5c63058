"""Read input tables with their declared schemas, never with schema inference."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tableguard.folders import StoragePath
from tableguard.model.spec import TableSpec
from tableguard.sources.store import StoredTable


def _get_submission_folder(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> StoragePath:
    return StoragePath(spark, f"{data_dir}/{spec.name}.parquet")


def _get_stored_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> StoredTable:
    table = StoredTable.of(spark, data_dir, spec)
    if not table.exists():
        raise FileNotFoundError(f"{data_dir} holds no table {spec.name!r}")
    return table


def has_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    """Return whether ``read_table`` would find the table."""
    return (
        _get_submission_folder(spark, data_dir, spec).exists()
        or StoredTable.of(spark, data_dir, spec).exists()
    )


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from a directory of submitted files, or from the output root of a load.

    Submissions are named ``<table>.parquet`` and may be a single file or a directory of files.
    """
    source = _get_submission_folder(spark, data_dir, spec)
    if source.exists():
        return spark.read.schema(spec.schema).parquet(source.path)
    return _get_stored_table(spark, data_dir, spec).read()


def read_tables(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {spec.name: read_table(spark, data_dir, spec) for spec in specs}


def stream_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, batch_bytes: int
) -> DataFrame:
    """Stream a table's files as they arrive, reading about ``batch_bytes`` per micro-batch."""
    source = _get_submission_folder(spark, data_dir, spec)
    # The file stream source requires a directory or glob, so match a single file with a glob.
    path = f"{data_dir}/{{{spec.name}.parquet}}" if source.is_file() else source.path
    reader = spark.readStream.schema(spec.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The default maxFileAge silently skips files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec], *settings: object
) -> str:
    """Return a short hash of the tables' current file signatures and the processing settings."""
    signatures = []
    for spec in specs:
        source = _get_submission_folder(spark, data_dir, spec)
        if not source.exists():
            source = StoragePath(spark, _get_stored_table(spark, data_dir, spec).path)
        signatures.append(source.signature())
    return hashlib.sha256(repr((signatures, settings)).encode()).hexdigest()[:12]
