"""Publish a role's datasets, each to its own directory under the role's root.

Each publish writes a complete new version to ``<root>/editions/<role>/``, and the current version is the
role's root. It contains exactly what the role may read, so revoked datasets are excluded. Nothing is
deleted: earlier versions are restricted to owner-only access and listed for retention.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tableguard.concurrency import run_concurrently
from tableguard.folders import StoragePath
from tableguard.functions.predicates import literal
from tableguard.model.roles import AGENT, LEADER, Role
from tableguard.operators.unions import union_all
from tableguard.plans.access.views import DATASETS, TableReader
from tableguard.sources.commits import Commit, CommitLog, Mode
from tableguard.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def publish_leader_role(
    spark: SparkSession, data_dir: str, out: str | None = None, *, role: Role = LEADER
) -> DataFrame:
    """Publish the leader role's datasets and return each dataset's columns and row count."""
    return _publish_and_describe(Workspace(spark, data_dir, out), role)


def publish_agent_role(
    spark: SparkSession, data_dir: str, out: str | None = None, *, role: Role = AGENT
) -> DataFrame:
    """Publish the field agent role's datasets and return each dataset's columns and row count."""
    return _publish_and_describe(Workspace(spark, data_dir, out), role)


def publish_for_role(
    space: Workspace,
    role: Role,
    read: TableReader,
    *,
    has_copies: bool = True,
    label: str | None = None,
) -> None:
    """Write a new version of the role's datasets from the tables returned by ``read``.

    Loaded tables have no exact duplicates. Passing ``has_copies=False`` for them skips deduplication,
    reducing most datasets to a plain scan and write.
    """
    if unknown_datasets := set(role.reads) - set(DATASETS):
        raise ValueError(
            f"role {role.name} is granted unknown datasets {sorted(unknown_datasets)}"
        )

    def write_version(commit: Commit) -> None:
        def write_dataset(name: str) -> None:
            DATASETS[name].rows(read, without_copies=has_copies).write.parquet(
                f"{commit.path}/{name}"
            )

        run_concurrently(space.spark, write_dataset, role.reads)

    version_log = _get_version_log(space.spark, space.root, role.name)
    version_log.commit(Mode.LOAD, label, write_version)
    for path in version_log.superseded():
        StoragePath(space.spark, path).close_to_others()
    logger.info(
        "the root of role %s is %s",
        role.name,
        role_root(space.spark, space.root, role.name),
    )


def role_root(spark: SparkSession, root: str, role_name: str) -> str:
    """Return the path of the role's latest version, the only directory it needs read access to."""
    versions = _get_version_log(spark, root, role_name).history()
    if not versions:
        raise FileNotFoundError(
            f"nothing is published for role {role_name!r} under {root}"
        )
    return versions[-1].path


def register_role_views(
    spark: SparkSession, root: str, role_name: str
) -> dict[str, DataFrame]:
    """Read a role's current datasets and register them as temp views named ``<role>_role_<dataset>``.

    Views of revoked datasets are dropped.
    """
    paths = {
        path.rpartition("/")[2]: path
        for path in StoragePath(spark, role_root(spark, root, role_name)).glob("[a-z]*")
    }
    datasets = dict(
        zip(
            paths,
            run_concurrently(
                spark, lambda path: spark.read.parquet(path), paths.values()
            ),
        )
    )
    for name in DATASETS:
        if name in datasets:
            datasets[name].createOrReplaceTempView(f"{role_name}_role_{name}")
        else:
            spark.catalog.dropTempView(f"{role_name}_role_{name}")
    return datasets


def _get_version_log(spark: SparkSession, root: str, role_name: str) -> CommitLog:
    return CommitLog(spark, f"{root}/editions/{role_name}")


def _publish_and_describe(space: Workspace, role: Role) -> DataFrame:
    publish_for_role(space, role, space.submitted)
    empty_summary = space.spark.sql(
        "SELECT '' AS dataset, '' AS column_names, 0L AS n_rows LIMIT 0"
    )
    summaries = (
        df.selectExpr(
            f"{literal(name)} AS dataset",
            f"{literal(','.join(df.columns))} AS column_names",
            "count(*) AS n_rows",
        )
        for name, df in register_role_views(space.spark, space.root, role.name).items()
    )
    return union_all([empty_summary, *summaries])
