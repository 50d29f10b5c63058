"""Shared corpus utilities: document loading and filtering, and SQL expressions for texts and words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.folders import StoragePath
from tableguard.scratch import materialize

# Spark SQL fragments. Whitespace is the ASCII space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"r'[\x20\x09-\x0D]+'"
WORD = r"r'[^\x20\x09-\x0D]+'"
DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT = "coalesce(text, '')"
WORDS = f"regexp_extract_all({TEXT}, {WORD}, 0)"

# Broadcast up to this many ids to drop, to avoid shuffling the texts. Larger sets use a shuffle join.
MAX_BROADCAST_DROPS = 2_000_000

# Typical size of a Parquet row group, the smallest unit that a task can read independently.
_ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from ``data_dir``, with ``doc_id``, ``text``, ``lang``, ``source`` and any other columns.

    Text is expensive to process for its size, so an input of a few small files is repartitioned across all cores.
    """
    location = StoragePath(spark, f"{data_dir}/documents.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(location.path)
    if (
        2 * len(docs.inputFiles()) <= n_cores
        and location.size() < n_cores * _ROW_GROUP_BYTES
    ):
        return docs.repartition(n_cores, "doc_id")
    return docs


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid column name collisions. Null texts become empty strings."""
    return docs.selectExpr(DOC_ID, f"{TEXT} AS text")


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids_df``, unchanged. Null ids never match."""
    return _join_ids(docs, ids_df, "left_semi")


def select_kept_documents(
    docs: DataFrame,
    keep_flags: DataFrame,
    max_broadcast_drops: int = MAX_BROADCAST_DROPS,
) -> DataFrame:
    """Return one unchanged row per kept id. ``keep_flags`` has ``doc_id`` and ``kept`` for every row of ``docs``.

    Most documents are kept and unique, so only dropped or duplicate ids are joined to the texts, and only
    rows with a duplicate id are deduplicated. Rows with a null id are dropped.
    """
    by_id = keep_flags.filter("doc_id IS NOT NULL").groupBy("doc_id")
    id_stats = by_id.agg(F.expr("bool_or(kept) AS kept"), F.expr("count(*) AS n_rows"))
    flagged_ids = materialize(
        id_stats.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    n_flagged, n_duplicated = flagged_ids.selectExpr(
        "count(*)", "count_if(kept)"
    ).first()
    if n_flagged <= max_broadcast_drops:
        flagged_ids = F.broadcast(flagged_ids)
    unique_docs = _join_ids(docs.filter("doc_id IS NOT NULL"), flagged_ids, "left_anti")
    return (
        unique_docs.union(
            filter_by_ids(docs, flagged_ids.filter("kept")).dropDuplicates(["doc_id"])
        )
        if n_duplicated
        else unique_docs
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured shuffle partition count, before any AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids = ids_df.select("doc_id").alias("chosen")
    return docs.alias("docs").join(
        ids, F.col("docs.doc_id") == F.col("chosen.doc_id"), how
    )
