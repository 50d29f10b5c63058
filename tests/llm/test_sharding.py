from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from xxhash import xxh64_intdigest
from tableguard.llm.sharding import build_directory, read_shards, write_shards
from tests.llm.support import make_corpus_df
from tests.support.compare import to_multiset, collect_as_map


def reference_sharding(rows, max_bytes):
    """Return the expected (doc_id, n_bytes, prefix, shard_bytes) for each row."""

    def compute_hash_bits(doc_id, text):
        key_hash = (
            42
            if doc_id is None
            else xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        )
        return f"{key_hash:064b}"[:42] + f"{xxh64_intdigest(text, 42):064b}"[:20]

    def assign_shards(members, prefix):
        shard_bytes = sum(len(text) for _, text in members)
        if shard_bytes <= max_bytes or len(set(members)) == 1:
            return [
                (doc_id, len(text), prefix, shard_bytes) for doc_id, text in members
            ]
        children = (
            (
                prefix + bit,
                [m for m in members if compute_hash_bits(*m)[len(prefix)] == bit],
            )
            for bit in "01"
        )
        return [
            row
            for child_prefix, child_members in children
            for row in assign_shards(child_members, child_prefix)
        ]

    return assign_shards([(row[0], (row[1] or "").encode()) for row in rows], "")


def test_directory_depth_grows_until_large_documents_are_in_separate_shards(spark):
    rows = [(doc_id, "x" * 60) for doc_id in range(300)]
    docs = make_corpus_df(spark, rows)
    directory = build_directory(docs, max_bytes=100)
    expected = {
        doc_id: int(f"1{prefix}", 2)
        for doc_id, _, prefix, _ in reference_sharding(rows, 100)
    }
    assert (
        collect_as_map(
            directory.assign(docs.withColumnRenamed("slot", "shard_id")),
            "doc_id",
            "shard_id",
        )
        == expected
    )
    assert directory.global_depth == max(expected.values()).bit_length() - 1 > 11


def test_splits_only_shards_that_exceed_max_bytes(spark):
    def assign_shards(rows):
        docs = make_corpus_df(spark, rows)
        return collect_as_map(
            build_directory(docs, max_bytes=100).assign(docs), "doc_id", "shard_id"
        )

    rows = [(doc_id, "x" * 10) for doc_id in range(60)]
    assert set(assign_shards(rows[:10]).values()) == {1}
    before = assign_shards(rows)
    after = assign_shards([*rows, (60, "x" * 100)])
    assert (
        len({before[doc_id] for doc_id in before if before[doc_id] != after[doc_id]})
        == 1
    )


def test_splits_only_hot_key_across_shards(spark):
    docs = make_corpus_df(
        spark,
        [
            (n, f"{n:010d}", None, "hot" if n % 3 == 0 else f"source{n % 40}")
            for n in range(300)
        ],
    )
    directory = build_directory(docs, max_bytes=200, key=["source"])
    assignments = to_multiset(directory.assign(docs), "source", "shard_id")
    assert (
        max(collect_as_map(directory.shards(), "shard_id", "shard_bytes").values())
        <= 200
        and assignments.total() == 300
    )
    assert [
        source
        for source, n in Counter(source for source, _ in assignments).items()
        if n > 1
    ] == ["hot"]


def test_lookup_prunes_unrelated_shards(spark, out):
    docs = make_corpus_df(
        spark, [(doc_id, "x" * 10) for doc_id in [*range(200), 7, None]]
    )
    write_shards(docs, out, max_bytes=200)
    sharded_corpus = read_shards(spark, out)
    expected = to_multiset(
        sharded_corpus.rows.filter("doc_id IN (7, 150) OR doc_id IS NULL")
    )
    required_partitions = {f"shard_id={row[-1]}" for row in expected}
    unrelated_files = [
        path
        for path in Path(out).glob("shards/*/*.parquet")
        if path.parent.name not in required_partitions
    ]
    # Corrupt the files that should be pruned so that reading any of them fails the test.
    for path in unrelated_files:
        path.write_bytes(b"not parquet")

    keys_df = spark.createDataFrame([(7,), (150,), (150,), (None,)], "doc_id int")
    assert to_multiset(sharded_corpus.find(keys_df)) == expected
    assert expected.total() == 4 and len(unrelated_files) > 8


def test_lookup_handles_split_key_and_empty_corpus(spark, tmp_path):
    docs = make_corpus_df(
        spark,
        [
            (n, f"{n:010d}", None, "hot" if n % 3 == 0 else f"source{n % 40}")
            for n in range(150)
        ],
    )
    keys_df = spark.createDataFrame([("hot",), ("unknown",)], "source string")
    for name, input_df, expected_ids in [
        ("full", docs, range(0, 150, 3)),
        ("empty", docs.limit(0), []),
    ]:
        write_shards(input_df, f"{tmp_path}/{name}", max_bytes=200, key=["source"])
        assert to_multiset(
            read_shards(spark, f"{tmp_path}/{name}").find(keys_df), "doc_id"
        ) == Counter(zip(expected_ids))
