"""Parquet storage for a table's accepted rows, quarantined rows and warnings::

    <root>/<table>/000001-load-<label>/part=rows/
                                       part=quarantine/
                                       part=warnings/

All three partitions are written in one pass over the validated rows and committed atomically. The commit's
``_MANIFEST`` lists the directories holding the table's rows as of that commit, for plain Parquet readers.
No manifest is written while there are uncompacted upserts; ``compact`` writes one again.
"""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.folders import StoragePath
from tableguard.model.spec import Key, TableSpec
from tableguard.operators.joins import lookup, with_match
from tableguard.operators.keys import first_per_key
from tableguard.operators.requests import REQUEST_SCHEMA
from tableguard.operators.verdicts import ACCEPTED, VERDICT_SCHEMA
from tableguard.sources.commits import Commit, CommitLog, Mode, commits_since_last

UPSERTS_PER_COMPACTION = 16

_REPLACE_ROWS = {Mode.LOAD, Mode.SNAPSHOT}
_REPLACE_QUARANTINE = {Mode.LOAD, Mode.RETRY}
_VALIDATION_SCHEMA = f"{VERDICT_SCHEMA}, request_id bigint, request {REQUEST_SCHEMA}"

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_N_PARTS = 3
_ACTIVE_WRITES_LOCK = threading.Lock()
# Per session: the number of active writes and the original config value to restore afterwards.
_active_writes: dict[SparkSession, tuple[int, str]] = {}


class StoredTable:
    """Reads and writes one table.

    The read methods take ``extra``, a DDL string for additional columns that a job wrote with
    the rows. These columns are null in rows that were written without them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Key = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.commits = CommitLog(spark, path)

    @classmethod
    def of(cls, spark: SparkSession, root: str, spec: TableSpec) -> "StoredTable":
        return cls(spark, f"{root}/{spec.name}", spec.stored_schema, spec.key)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits.history())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self.commits.find(label) is not None

    def read(
        self,
        before: str | None = None,
        extra: str = "",
        keys_of: DataFrame | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current rows, or the version preceding the commit labelled ``before``.

        If ``keys_of`` is given, only rows whose key occurs in that DataFrame are kept and merged.
        ``where`` is a predicate on key columns that is pushed down to the scan.
        """

        def scan(commits: Sequence[Commit], *extras: str) -> DataFrame:
            df = self._scan(commits, "rows", extra, *extras).filter(where)
            return df if keys_of is None else with_match(df, keys_of, self.key)

        base_commits, upsert_commits = self._live_commits(before)
        if not upsert_commits:
            return scan(base_commits)
        df = upserts_df = scan(upsert_commits, "commit_no int")
        if len(upsert_commits) > 1:
            df = first_per_key(upserts_df, self.key, order="commit_no DESC")
        if base_commits:
            changed_keys_df = upserts_df.groupBy(*self.key).agg(
                F.max("commit_no").alias("changed_in")
            )
            base_df = lookup(
                scan(base_commits, "commit_no int"), changed_keys_df, self.key
            )
            df = df.unionByName(
                base_df.filter("changed_in IS NULL OR changed_in < commit_no").drop(
                    "changed_in"
                )
            )
        return df.drop("commit_no")

    def quarantine(self, before: str | None = None) -> DataFrame:
        """Return rejected rows with their reasons and, if parsed from text, the original request."""
        commits = commits_since_last(self.commits.history(before), _REPLACE_QUARANTINE)
        return self._scan(commits, "quarantine", _VALIDATION_SCHEMA)

    def row_ids(self) -> DataFrame:
        """Return every ``row_id`` used by stored rows or by quarantined orphans that may be accepted on retry."""
        return (
            self.read()
            .select("row_id")
            .union(self.quarantine().filter("verdict = 'orphan'").select("row_id"))
        )

    def warnings(self) -> DataFrame:
        """Return accepted and rejected rows that failed a check, as listed in ``failed_checks``."""
        return self._scan(self.commits.history(), "warnings", _VALIDATION_SCHEMA)

    def written(self, label: str, extra: str = "") -> DataFrame:
        """Return the rows stored by the given commit."""
        return self._scan([self._commit(label)], "rows", extra)

    def refused(self, label: str) -> DataFrame:
        """Return the rows rejected by the given commit."""
        return self._scan([self._commit(label)], "quarantine", _VALIDATION_SCHEMA)

    def outcome(self, label: str, extra: str = "") -> DataFrame:
        """Return all rows stored or rejected by the given commit, with their verdicts."""
        return self._scan(
            [self._commit(label)], "{rows,quarantine}", _VALIDATION_SCHEMA, extra
        )

    def write(
        self,
        df: DataFrame,
        mode: Mode,
        label: str | None = None,
        sorted_by: str | None = None,
    ) -> None:
        """Commit the rows, skipping the write if this label is already committed.

        If ``df`` has a ``verdict`` column, rejected rows are quarantined, and only they retain
        their raw ``request``. Sorting files by the ``sorted_by`` column lets filters on that column
        skip most Parquet pages.
        """
        if mode is Mode.UPSERT and not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")

        def write_commit_files(commit: Commit) -> None:
            _write_parts(df, commit, sorted_by)
            live_commits = (
                [commit]
                if mode in _REPLACE_ROWS
                else [
                    *commits_since_last(self.commits.history(), _REPLACE_ROWS),
                    commit,
                ]
            )
            if all(live_commit.mode is not Mode.UPSERT for live_commit in live_commits):
                live_dirs = {
                    live_commit.path.rpartition("/")[2] for live_commit in live_commits
                }
                dirs_with_rows = (
                    path.split("/")[-2]
                    for path in self.commits.folder.glob("*/part=rows")
                )
                manifest = "".join(
                    f"{name}/part=rows\n"
                    for name in dirs_with_rows
                    if name in live_dirs
                )
                StoragePath(self.spark, commit.path).write_text("_MANIFEST", manifest)

        self.commits.commit(mode, label, write_commit_files)

    def compact(self, sorted_by: str | None = None) -> None:
        """Compact any pending upserts into a snapshot."""
        if self._live_commits()[1]:
            self.write(self.read(), Mode.SNAPSHOT, sorted_by=sorted_by)

    def compact_if_due(self, sorted_by: str | None = None) -> None:
        """Compact every ``UPSERTS_PER_COMPACTION`` upserts if they are at least as large as the base data.

        The size threshold keeps the cost of compaction proportional to the data written.
        """
        base_commits, upsert_commits = self._live_commits()
        is_due = upsert_commits and len(upsert_commits) % UPSERTS_PER_COMPACTION == 0
        if is_due and self._bytes(upsert_commits) >= self._bytes(base_commits):
            self.compact(sorted_by)

    def _commit(self, label: str) -> Commit:
        commit = self.commits.find(label)
        if commit is None:
            raise LookupError(f"{self.path} has no commit labelled {label!r}")
        return commit

    def _live_commits(
        self, before: str | None = None
    ) -> tuple[list[Commit], list[Commit]]:
        live_commits = commits_since_last(self.commits.history(before), _REPLACE_ROWS)
        return (
            [commit for commit in live_commits if commit.mode is not Mode.UPSERT],
            [commit for commit in live_commits if commit.mode is Mode.UPSERT],
        )

    def _bytes(self, commits: Sequence[Commit]) -> int:
        return sum(StoragePath(self.spark, commit.path).size() for commit in commits)

    def _scan(
        self, commits: Sequence[Commit], partition: str, *extras: str
    ) -> DataFrame:
        schema = ", ".join(filter(None, (self.schema, *extras)))
        commit_paths = {commit.path for commit in commits}
        paths = [
            path
            for path in self.commits.folder.glob(f"*/part={partition}")
            if path.rpartition("/")[0] in commit_paths
        ]
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        return self.spark.read.schema(schema).parquet(*paths)


def _write_parts(df: DataFrame, commit: Commit, sorted_by: str | None) -> None:
    if commit.mode not in _REPLACE_ROWS:
        df = df.withColumn("commit_no", F.lit(commit.number))
    if "verdict" not in df.columns:
        (df.sortWithinPartitions(sorted_by) if sorted_by else df).write.parquet(
            f"{commit.path}/part=rows"
        )
        return
    if "request" in df.columns:
        df = df.withColumn("request", F.expr(f"IF({ACCEPTED}, NULL, request)"))
    partition_expr = f"IF({ACCEPTED}, 'rows', 'quarantine')"
    if "failed_checks" in df.columns and commit.mode is not Mode.RETRY:
        partition_expr = f"explode(IF(failed_checks != '', array({partition_expr}, 'warnings'), array({partition_expr})))"
    df = df.selectExpr("*", f"{partition_expr} AS part")
    if sorted_by:
        df = df.sortWithinPartitions("part", sorted_by)
    with _concurrent_output_writers(df.sparkSession):
        df.write.partitionBy("part").parquet(commit.path)


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task write all output partitions concurrently, avoiding the default buffering and sort by partition."""
    with _ACTIVE_WRITES_LOCK:
        n_writes, original_limit = _active_writes.get(spark) or (
            0,
            spark.conf.get(_MAX_WRITERS_CONF),
        )
        # Spark falls back to sorting as soon as the limit is reached, so allow one extra writer.
        spark.conf.set(_MAX_WRITERS_CONF, max(int(original_limit), _N_PARTS + 1))
        _active_writes[spark] = n_writes + 1, original_limit
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            n_writes, original_limit = _active_writes.pop(spark)
            if n_writes > 1:
                _active_writes[spark] = n_writes - 1, original_limit
            else:
                spark.conf.set(_MAX_WRITERS_CONF, original_limit)
