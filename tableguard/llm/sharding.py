"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose hash starts with its prefix. Only buckets over the byte limit are split
on the next bit, so when a corpus grows only the shards that overflow change.

A bucket's id is its prefix with a leading 1 bit: the root is 1, and bucket n splits into 2n and 2n + 1.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableguard.folders import StoragePath
from tableguard.llm.corpus import TEXT
from tableguard.operators.joins import lookup
from tableguard.scratch import materialize

ROW_BYTES = f"CAST(octet_length({TEXT}) AS BIGINT)"

# An address is key hash bits followed by text hash bits, so that a key too large for one shard can be split.
_KEY_BITS, _TEXT_BITS = 42, 20
_HASH_BITS = _KEY_BITS + _TEXT_BITS
# Each pass goes this many bits deeper than a uniform distribution would need, so one pass is nearly always enough.
# Each further pass reads only the rows of buckets that still overflow, and at least doubles the depth.
_SPARE_BITS = 3
# Maximum number of shard ids in a partition filter. Lookups that need more fall back to a full scan.
_MAX_NAMED_SHARDS = 10_000


@dataclass(frozen=True)
class ShardDirectory:
    """Maps the first ``global_depth`` bits of a key's hash to its shard.

    ``entries`` has ``slot``, ``shard_id``, ``local_depth`` and ``shard_bytes``. A shard whose local depth
    is less than the global depth covers several slots. Empty slots are not stored.
    """

    key: Sequence[str]
    global_depth: int
    entries: DataFrame

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``shard_id`` to the rows the directory was built from, replacing any existing column of that name."""
        docs_with_slot = docs.selectExpr(
            "struct(*) AS doc",
            f"{_bucket(_row_address(self.key), self.global_depth)} AS slot",
        )
        joined = lookup(
            docs_with_slot, self.entries.select("slot", "shard_id"), ["slot"]
        )
        data_columns = [name for name in docs.columns if name.lower() != "shard_id"]
        return joined.select(
            *(F.col("doc")[name].alias(name) for name in data_columns), "shard_id"
        )

    def shards(self) -> DataFrame:
        """Return one row per shard: ``shard_id``, ``prefix`` (a bit string), ``local_depth`` and ``shard_bytes``."""
        prefix_expr = "substring(bin(shard_id), 2) AS prefix"
        return self.entries.selectExpr(
            "shard_id", prefix_expr, "local_depth", "shard_bytes"
        ).distinct()

    def shards_of(self, keys: DataFrame) -> DataFrame:
        """Return each ``shard_id`` that may contain one of the keys. A key maps to one shard unless it was split."""
        depth = min(self.global_depth, _KEY_BITS)
        key_slots = keys.selectExpr(
            f"{_bucket(_key_address(self.key), depth)} AS slot"
        ).distinct()
        entries = self.entries.selectExpr(
            f"shiftright(slot, {self.global_depth - depth}) AS slot", "shard_id"
        )
        return (
            lookup(entries, key_slots, ["slot"], "left_semi")
            .select("shard_id")
            .distinct()
        )


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus written by ``write_shards``: all rows with their ``shard_id``, and the shard directory."""

    rows: DataFrame
    directory: ShardDirectory

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``keys``, using shard pruning and a null-safe join."""
        key_columns = self.directory.key
        schema = self.rows.schema
        # Cast to the stored types, because a value's hash depends on its type.
        keys = keys.select(
            *(F.col(name).cast(schema[name].dataType) for name in key_columns)
        )
        shard_ids = [
            row.shard_id
            for row in self.directory.shards_of(keys).take(_MAX_NAMED_SHARDS + 1)
        ]
        rows = (
            self.rows.filter(F.col("shard_id").isin(shard_ids))
            if len(shard_ids) <= _MAX_NAMED_SHARDS
            else self.rows
        )
        join_conditions = [
            F.col(f"stored.{name}").eqNullSafe(F.col(f"wanted.{name}"))
            for name in key_columns
        ]
        return rows.alias("stored").join(
            keys.alias("wanted"), join_conditions, "left_semi"
        )


def build_directory(
    docs: DataFrame, max_bytes: int, key: Sequence[str] = ("doc_id",)
) -> ShardDirectory:
    """Build a shard directory by splitting buckets until each holds at most ``max_bytes`` of UTF-8 text.

    A null text counts as zero bytes, and a null key hashes like any other value. Rows with the same key
    share a shard unless they alone exceed the limit, in which case they are split by text hash. A shard is
    oversized only if a single text, including its duplicate rows, exceeds the limit; it then holds nothing else.
    Empty input produces no shards. Other columns are not read.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = pending = materialize(
        docs.selectExpr(f"{_row_address(key)} AS address", f"{ROW_BYTES} AS n_bytes")
    )
    largest_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
    unsplit_buckets = []
    min_depth = 0
    global_depth = 0
    while True:
        max_depth = min(
            2 * min_depth + (largest_bytes // max_bytes).bit_length() + _SPARE_BITS,
            _HASH_BITS,
        )
        buckets = materialize(
            _compute_bucket_sizes(pending, min_depth, max_depth, max_bytes)
        )
        unsplit_buckets.append(buckets.filter("NOT splits"))
        deepest_split = (
            buckets.filter("splits")
            .agg(F.max(F.struct("local_depth", "shard_bytes")))
            .first()[0]
        )
        if deepest_split:
            global_depth = deepest_split.local_depth + 1
            largest_bytes = deepest_split.shard_bytes
        if global_depth <= max_depth:
            return ShardDirectory(
                key,
                global_depth,
                _build_directory_entries(
                    rows, reduce(DataFrame.union, unsplit_buckets), global_depth
                ),
            )
        overflowing = buckets.filter(f"splits AND local_depth = {max_depth}").select(
            "shard_id"
        )
        assigned = pending.withColumn("shard_id", F.expr(_bucket("address", max_depth)))
        pending = materialize(
            lookup(assigned, overflowing, ["shard_id"], "left_semi").drop("shard_id")
        )
        min_depth = max_depth + 1


def write_shards(
    docs: DataFrame, path: str, max_bytes: int, key: Sequence[str] = ("doc_id",)
) -> ShardDirectory:
    """Write a Parquet file per shard under ``path/shards/shard_id=N``, and the directory to ``path/directory``.

    Neither output path may already exist. All input columns are kept, except one named ``shard_id``.
    ``path/layout.json`` stores the key, global depth and schema. It is written last and serves as the success marker.
    """
    directory = build_directory(docs, max_bytes, key)
    assigned = directory.assign(docs)
    assigned.repartition("shard_id").write.partitionBy("shard_id").parquet(
        f"{path}/shards"
    )
    directory.entries.write.parquet(f"{path}/directory")
    layout = {
        "key": list(key),
        "global_depth": directory.global_depth,
        "schema": assigned.schema.jsonValue(),
    }
    StoragePath(docs.sparkSession, path).write_text("layout.json", json.dumps(layout))
    return directory


def read_shards(spark: SparkSession, path: str) -> ShardedCorpus:
    """Read a corpus from a completed ``write_shards`` run."""
    layout = json.loads(spark.read.text(f"{path}/layout.json").first().value)
    rows = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(
        f"{path}/shards"
    )
    entries = spark.read.parquet(f"{path}/directory")
    return ShardedCorpus(
        rows, ShardDirectory(layout["key"], layout["global_depth"], entries)
    )


def _key_address(key: Sequence[str]) -> str:
    key_hash_expr = f"shiftleft(shiftrightunsigned(xxhash64({', '.join(key)}), {64 - _KEY_BITS}), {_TEXT_BITS})"
    return f"({1 << _HASH_BITS}L | {key_hash_expr})"


def _row_address(key: Sequence[str]) -> str:
    """Return SQL for a row's bucket id at the maximum depth."""
    return f"({_key_address(key)} | shiftrightunsigned(xxhash64({TEXT}), {64 - _TEXT_BITS}))"


def _bucket(address: str, depth: int) -> str:
    return f"shiftright({address}, {_HASH_BITS - depth})"


def _explode_ancestor_buckets(
    slots: DataFrame, min_depth: int, slot_depth: int
) -> DataFrame:
    """Explode each slot into one row per bucket that contains it, from ``min_depth`` to ``slot_depth``."""
    levels = slots.selectExpr(
        "*", f"explode(sequence({min_depth}, {slot_depth})) AS local_depth"
    )
    return levels.selectExpr(
        "*", f"shiftright(slot, {slot_depth} - local_depth) AS shard_id"
    )


def _compute_bucket_sizes(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    slots = rows.groupBy(F.expr(f"{_bucket('address', max_depth)} AS slot")).agg(
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("min(address) AS lowest"),
        F.expr("max(address) AS highest"),
    )
    return (
        _explode_ancestor_buckets(slots, min_depth, max_depth)
        .groupBy("shard_id", "local_depth")
        .agg(
            F.expr("sum(n_bytes) AS shard_bytes"),
            F.expr(
                f"sum(n_bytes) > {max_bytes} AND min(lowest) < max(highest) AS splits"
            ),
        )
    )


def _build_directory_entries(
    rows: DataFrame, unsplit_buckets: DataFrame, global_depth: int
) -> DataFrame:
    """Map each non-empty slot to the shallowest unsplit bucket that contains it."""
    slots = rows.selectExpr(f"{_bucket('address', global_depth)} AS slot").distinct()
    ancestors = lookup(
        _explode_ancestor_buckets(slots, 0, global_depth),
        unsplit_buckets,
        ["shard_id", "local_depth"],
        "inner",
    )
    slot_shards = ancestors.groupBy("slot").agg(
        F.expr("min(struct(shard_id, local_depth, shard_bytes)) AS shard")
    )
    return materialize(slot_shards.select("slot", "shard.*"))
