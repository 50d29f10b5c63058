"""Access to the tables in a job's input directory and output root."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tableguard.model.spec import Key, TableSpec
from tableguard.operators.audit import log_rows
from tableguard.operators.joins import distinct_keys
from tableguard.scratch import new_scratch_path
from tableguard.sources.commits import Mode
from tableguard.sources.files import fingerprint_inputs, read_table
from tableguard.sources.store import StoredTable

logger = logging.getLogger(__name__)

Prepare = Callable[[DataFrame], DataFrame]


class Workspace:
    """A job's input directory and output root. ``out`` defaults to a new path in the shared scratch directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.root = str(out or new_scratch_path(spark, "out"))
        if not out:
            logger.info("writing to %s", self.root)

    def submitted(self, spec: TableSpec) -> DataFrame:
        """Read a table from the input directory."""
        return read_table(self.spark, self.data_dir, spec)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the stored table for ``spec`` under the output root."""
        return StoredTable.of(self.spark, self.root, spec)

    def waiting(self, spec: TableSpec) -> StoredTable:
        """Return the separate quarantine for pending rows that may be accepted once more stream data arrives."""
        return StoredTable(
            self.spark, f"{self.root}/{spec.name}_waiting", spec.stored_schema
        )

    def current(self, spec: TableSpec, prepare: Prepare | None = None) -> DataFrame:
        """Read the stored table, falling back to the input table with ``prepare`` applied."""
        table = self.table(spec)
        if table.exists():
            return table.read()
        input_df = self.submitted(spec)
        return prepare(input_df) if prepare else input_df

    def parent_keys(self, parents: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Map each parent table's name to its current distinct keys."""
        return {
            parent.name: distinct_keys(self.current(parent), parent.key)
            for parent in parents
        }

    def seeded(self, spec: TableSpec, prepare: Prepare | None = None) -> StoredTable:
        """Return the stored table, seeding it from the input if it does not exist yet."""
        table = self.table(spec)
        if not table.exists():
            table.write(self.current(spec, prepare=prepare), Mode.LOAD, "seed")
        return table

    def log(self, spec: TableSpec) -> StoredTable:
        """Return the audit log of inserts into a table."""
        fields_ddl = ", ".join(f"{field.name} {field.type}" for field in spec.fields)
        schema = f"actor string, logged_at timestamp_ntz, {fields_ddl}"
        return StoredTable(self.spark, f"{self.root}/{spec.name}_log", schema, spec.key)

    def log_inserts(
        self, spec: TableSpec, inserted_df: DataFrame, mode: Mode, label: str
    ) -> None:
        """Write committed rows to the audit log if their table is audited.

        The log is derived from the stored rows and committed under the same label. If the job stops
        between the two commits, a rerun skips the table write and completes the log.
        """
        if spec.audited:
            self.log(spec).write(log_rows(inserted_df, spec), mode, label)

    def label(
        self,
        job_name: str,
        run_name: str | None,
        inputs: Iterable[TableSpec],
        *settings: object,
    ) -> str:
        """Build a job's commit label from ``run_name``, defaulting to a fingerprint of its inputs and settings."""
        return f"{job_name}-{run_name or fingerprint_inputs(self.spark, self.data_dir, inputs, *settings)}"

    def derived(self, name: str, template_df: DataFrame, key: Key = ()) -> StoredTable:
        """Return a result table under the output root with the schema of ``template_df``."""
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in template_df.dtypes
        )
        return StoredTable(self.spark, f"{self.root}/{name}", schema, key)

    def save(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite a result table and read it back."""
        table = self.derived(name, df)
        table.write(df, Mode.LOAD, label)
        return table.read()
