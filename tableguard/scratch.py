"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tableguard.folders import StoragePath

_SHARED_FOLDER_LOCK = threading.Lock()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder. On a cluster no
    such folder is visible to all executors.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tableguard-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/tableguard-{purpose}-{uuid.uuid4().hex}"


class _ScratchFolder(StoragePath):
    """A uniquely named temporary directory, owned by this run and therefore safe to delete."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self._spark = spark

    def hold(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        rows.write.parquet(self.path, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. The files are deleted when the application exits.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size
    statistics for deciding whether to broadcast.
    """
    scratch_dir = _ScratchFolder(rows.sparkSession)
    try:
        return scratch_dir.hold(rows, compression)
    finally:
        scratch_dir.remove_on_exit()


def materialize_in_order(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame, preserving its partitioning and the row order within each partition."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage the DataFrame as Parquet, read it back in ``spark``, and delete the files when the block exits."""
    scratch_dir = _ScratchFolder(spark)
    try:
        yield scratch_dir.hold(rows)
    finally:
        scratch_dir.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each action's shuffle files as soon as the action completes.

    Otherwise the files remain until garbage collection, and a job with several materialized steps needs
    disk space for all its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
