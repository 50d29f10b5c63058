from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tableguard.model.tables import INCIDENT, OPERATION_COMPLETED
from tableguard.plans import layout
from tableguard.plans.layout.clustering import clustered_write
from tableguard.scratch import materialize, get_shared_folder, staged
from tableguard.sources import store
from tableguard.sources.clustering import get_file_ranges, verify_clustered
from tableguard.sources.commits import Mode
from tableguard.sources.files import fingerprint_inputs, read_table
from tableguard.sources.store import StoredTable
from tableguard.sources.workspace import Workspace
from tests.support.compare import to_multiset, collect_as_map, settings
from tests.support.faults import get_file_mtimes, stopped_at
from tests.support.tables import add_file


@pytest.fixture
def table(spark, out):
    return StoredTable(spark, f"{out}/pairs", "k int, v string", key=("k",))


@pytest.fixture
def pairs(spark):
    return lambda values, columns="k, v": spark.sql(
        f"SELECT * FROM VALUES {values} AS t({columns})"
    )


def test_write_modes_produce_expected_rows(table, pairs):
    steps = [
        (Mode.LOAD, "(1, 'a'), (2, 'b')", {1: "a", 2: "b"}),
        (Mode.APPEND, "(3, 'c')", {1: "a", 2: "b", 3: "c"}),
        (Mode.UPSERT, "(1, 'x'), (4, 'd')", {1: "x", 2: "b", 3: "c", 4: "d"}),
        (Mode.UPSERT, "(1, string(NULL))", {1: None, 2: "b", 3: "c", 4: "d"}),
        (Mode.SNAPSHOT, "(9, 'z')", {9: "z"}),
    ]
    assert table.read().isEmpty()
    for i, (mode, values, expected) in enumerate(steps):
        table.write(pairs(values), mode, f"step{i}")
        assert collect_as_map(table.read(), "k", "v") == expected
    assert collect_as_map(table.read(before="step3"), "k", "v") == steps[2][2]


def test_upsert_does_not_supersede_later_appends(table, pairs):
    table.write(pairs("(1, 'old'), (2, 'b')"), Mode.APPEND)
    table.write(pairs("(1, 'new')"), Mode.UPSERT)
    table.write(pairs("(1, 'too')"), Mode.APPEND)
    assert to_multiset(table.read(keys_of=pairs("(1, '')")), "v") == {
        ("new",): 1,
        ("too",): 1,
    }


def test_quarantine_is_preserved_by_snapshot_and_cleared_by_load(table, pairs):
    validated_df = pairs(
        "(1, 'a', 'accepted', 'size'), (2, 'b', 'limit', '')",
        "k, v, verdict, failed_checks",
    )
    table.write(validated_df, Mode.LOAD)
    assert (
        to_multiset(table.read(), "k")
        == to_multiset(table.warnings(), "k")
        == {(1,): 1}
    )
    assert to_multiset(table.quarantine(), "k") == {(2,): 1}
    table.write(pairs("(3, 'c')"), Mode.SNAPSHOT)
    assert table.quarantine().count() == 1
    table.write(pairs("(3, 'c')"), Mode.LOAD)
    assert table.quarantine().isEmpty() and table.warnings().isEmpty()


def test_uncommitted_write_is_invisible_and_committed_write_is_idempotent(table, pairs):
    with stopped_at("pairs"):
        table.write(pairs("(1, 'lost')"), Mode.APPEND, "monday")
    assert not table.exists()
    uncommitted_mtimes = get_file_mtimes(table.path)

    table.write(pairs("(1, 'kept')"), Mode.APPEND, "monday")
    table.write(pairs("(1, 'ignored')"), Mode.APPEND, "monday")
    assert to_multiset(table.read()) == {(1, "kept"): 1}
    assert uncommitted_mtimes.items() <= get_file_mtimes(table.path).items()


def test_write_rejects_path_traversal_in_label(table, pairs):
    with pytest.raises(ValueError, match="label"):
        table.write(pairs("(1, 'a')"), Mode.APPEND, "../elsewhere")


def test_compaction_merges_upserts_and_preserves_labels(table, pairs, monkeypatch):
    monkeypatch.setattr(store, "UPSERTS_PER_COMPACTION", 3)
    for i in range(3):
        table.write(pairs(f"({i % 2}, 'v{i}')"), Mode.UPSERT, f"batch{i}")
        table.compact_if_due()
    assert all("-snapshot-" in path for path in table.read().inputFiles())
    assert collect_as_map(table.read(), "k", "v") == {0: "v2", 1: "v1"}
    assert table.has("batch0")


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    with staged(spark, spark.range(3)) as staged_df:
        files = [Path(path.removeprefix("file://")) for path in staged_df.inputFiles()]
        assert files and all(
            path.is_relative_to(checkpoint_dir) and path.exists() for path in files
        )
    assert not any(path.exists() for path in files)
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_missing_table_error_includes_table_name(spark, out):
    with pytest.raises(FileNotFoundError, match="incident"):
        read_table(spark, out, INCIDENT)


def test_fingerprint_changes_with_files_and_settings(spark, out):
    add_file(out, "incident", [])
    baseline = fingerprint_inputs(spark, out, [INCIDENT])
    assert (
        fingerprint_inputs(spark, f"{out}/", [INCIDENT])
        == baseline
        != fingerprint_inputs(spark, out, [INCIDENT], "strict")
    )
    add_file(out, "incident", [])
    assert fingerprint_inputs(spark, out, [INCIDENT]) != baseline


def test_clustering_balances_files_when_duplicate_rows_skew_one_date(
    spark, tmp_path, out
):
    rows = [
        {"row_id": n, "end_date": date(2020, 1, 1 + n % 28) if n % 50 else None}
        for n in range(1, 1001)
    ]
    add_file(tmp_path, "operation_completed", rows + [rows[9]] * 1000)
    clustered_df = clustered_write(
        Workspace(spark, tmp_path, out), OPERATION_COMPLETED, "end_date", files=8
    )

    assert to_multiset(clustered_df) == to_multiset(
        read_table(spark, tmp_path, OPERATION_COMPLETED)
    )
    assert get_file_ranges(clustered_df, "end_date").count() == 8
    assert max(to_multiset(clustered_df, "_metadata.file_name").values()) < 400


def test_verify_clustered_rejects_overlapping_file_ranges(spark, out):
    spark.range(100).repartition(2).write.parquet(out)
    with pytest.raises(RuntimeError, match="overlap"):
        verify_clustered(spark.read.parquet(out), "id")


def test_sorted_output_is_globally_ordered_across_files(spark, messy_dir, out):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        layout.operations_by_end_date(spark, messy_dir, out)
    files = sorted(Path(out).rglob("part-*.parquet"))
    sort_numbers = [
        n for path in files for n in pq.ParquetFile(path).read()["sort_no"].to_pylist()
    ]
    assert len(files) > 1 and sort_numbers == list(range(1, 701))


def test_external_reader_gets_current_rows_from_manifest(table, pairs):
    def read_from_manifest():
        latest_commit_dir = max(Path(table.path).glob("*/_COMMITTED")).parent
        data_dirs = (latest_commit_dir / "_MANIFEST").read_text().split()
        return sorted(
            v
            for data_dir in data_dirs
            for v in pq.read_table(latest_commit_dir.parent / data_dir)["v"].to_pylist()
        )

    table.write(
        pairs("(1, 'a', 'accepted'), (2, 'b', 'limit')", "k, v, verdict"), Mode.LOAD
    )
    table.write(pairs("(3, 'c')"), Mode.APPEND)
    assert read_from_manifest() == ["a", "c"]
    table.write(pairs("(1, 'x')"), Mode.UPSERT)
    with pytest.raises(FileNotFoundError):
        read_from_manifest()
    table.compact()
    assert read_from_manifest() == ["c", "x"]


def test_superseded_data_paths_are_listed_for_retention(table, pairs):
    for i, mode in enumerate(
        [Mode.LOAD, Mode.APPEND, Mode.SNAPSHOT, Mode.SNAPSHOT, Mode.APPEND]
    ):
        table.write(pairs("(1, 'a')"), mode, f"step{i}")
        superseded = [path.partition("step")[2] for path in table.commits.superseded()]
        assert superseded == [f"{step}/part=rows" for step in range([0, 0, 2, 3, 3][i])]
