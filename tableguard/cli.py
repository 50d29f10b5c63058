"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableguard.catalog import register_views_and_functions
from tableguard.folders import StoragePath
from tableguard.jobs import JOBS, Job
from tableguard.model.tables import ALL_TABLES
from tableguard.session import build_session
from tableguard.sources.commits import CommitLog
from tableguard.sources.store import StoredTable

# argparse settings by type annotation. Arguments of other types can only be passed from Python.
_OPTIONS = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Collection[str]: {"nargs": "*"},
}


def sql(
    spark: SparkSession, data_dir: str, *, statement: str, user: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement over a directory's tables, views, quarantined rows and warnings."""
    register_views_and_functions(spark, data_dir, user)
    return spark.sql(statement)


def superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directories under an output root that a later load, snapshot or publication has superseded.

    No job deletes them; cleanup is left to the storage owner's retention policy.
    """
    root = StoragePath(spark, data_dir)
    tables = {
        path.rpartition("/")[0]
        for path in root.glob("{*,editions/*,intake/*,routed/*}/[0-9]*-*-*")
    }
    paths = [
        (path,)
        for table in sorted(tables)
        for path in CommitLog(spark, table).superseded()
    ]
    return spark.createDataFrame(paths, "path string")


def compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending upserts into each table under an output root and return the current manifest paths."""
    manifests = []
    for spec in ALL_TABLES:
        if (table := StoredTable.of(spark, data_dir, spec)).exists():
            table.compact()
            manifests.append(
                (spec.name, f"{table.commits.history()[-1].path}/_MANIFEST")
            )
    return spark.createDataFrame(manifests, "table_name string, manifest string")


COMMANDS = {**JOBS, "sql": sql, "compact": compact, "superseded": superseded}


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tableguard", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "data_dir", help="a folder of submitted tables, or the root that a load wrote"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if it is not saved",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation in _OPTIONS:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    f"default: {parameter.default}"
                    if parameter.default and not required
                    else None
                ),
                **_OPTIONS[parameter.annotation],
            )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    show_rows = arguments.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tableguard").setLevel(logging.INFO)

    result_df = job(SparkSession.getActiveSession() or build_session(), **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(show_rows, truncate=False)
