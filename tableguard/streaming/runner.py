"""Helpers for writing streams to stored tables with exactly-once semantics.

Spark replays an unfinished micro-batch from its checkpoint with the same batch ID, and tables skip
labels they have already committed. Labelling commits by batch ID therefore makes replays idempotent.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tableguard.scratch import staged
from tableguard.sources.commits import Mode
from tableguard.sources.store import StoredTable
from tableguard.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, str], None]

# A backlog is processed in restartable micro-batches of this size: a few waves of tasks on a large cluster.
BATCH_BYTES = 4 * 2**40

# Duplicates can arrive arbitrarily late, so keys are never evicted. This requires an off-heap state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CLUSTER_STATE_PARTITIONS = 200
_QUERY_START_LOCK = threading.Lock()


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Keep only the first row for each key, regardless of how late duplicates arrive.

    No watermark is used, since it would drop late rows. Streaming ``dropDuplicates`` has no
    map-side aggregation and would shuffle all rows of a hot key to one task, so each task first
    deduplicates within its own Arrow batches.
    """
    key = list(key)

    def deduplicate_batches(batches):
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "position", pa.array(np.arange(len(batch)))
            )
            first_positions = keys.group_by(key, use_threads=False).aggregate(
                [("position", "min")]
            )
            yield batch.take(first_positions["position_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key
    )


def make_table_handler(table: StoredTable, mode: Mode) -> BatchHandler:
    """Return a handler that commits each micro-batch to ``table`` unchanged."""

    def commit_batch(batch: DataFrame, label: str) -> None:
        if table.has(label):
            # The output is already committed, but Spark saves a replayed batch's state only if it is computed.
            batch.write.format("noop").mode("append").save()
        table.write(batch, mode, label)
        table.compact_if_due()

    return commit_batch


def make_batch_job_handler(
    spark: SparkSession, job: BatchHandler, *sort_columns: str
) -> BatchHandler:
    """Return a handler that stages each micro-batch in the ``spark`` session and passes it to ``job``.

    The job can then read the batch repeatedly without rerunning the stream's stateful operators, and
    its joins use adaptive query execution, which the stream's own session disables. Sorting by
    ``sort_columns`` lets filters on those columns skip most of the batch.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        with staged(
            spark, batch.sortWithinPartitions(*sort_columns) if sort_columns else batch
        ) as staged_df:
            job(staged_df, label)

    return process_batch


def run_stream(
    space: Workspace,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None = None,
) -> None:
    """Run the stream in update mode, calling ``handler`` with each micro-batch and its commit label.

    Returns once all available files are processed. If ``every`` is a trigger interval such as
    ``"1 minute"``, polls for new files until the query is stopped.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{space.root}/_checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(lambda batch, batch_id: handler(batch, f"{name}-{batch_id}"))
    )
    with _QUERY_START_LOCK, _state_defaults(space.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings so that a query inherits them at startup."""
    # A stream's partition count is fixed on its first run, when the cluster may still be starting up.
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = (
        n_cores
        if spark.sparkContext.master.startswith("local")
        else max(n_cores, _CLUSTER_STATE_PARTITIONS)
    )
    defaults = {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_partitions)}

    unset_settings = [
        setting for setting in defaults if spark.conf.get(setting, None) is None
    ]
    for setting in unset_settings:
        spark.conf.set(setting, defaults[setting])
    try:
        yield
    finally:
        for setting in unset_settings:
            spark.conf.unset(setting)
