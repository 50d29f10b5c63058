"""Submit independent Spark jobs concurrently so that small jobs don't leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tableguard.model.spec import TableSpec

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items, one thread each, inheriting the caller's job group and tags."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def with_ancestors(specs: Iterable[TableSpec]) -> list[TableSpec]:
    """Return the tables and their ancestors, deduplicated and in topological order (parents first)."""
    ordered: dict[str, TableSpec] = {}
    for spec in specs:
        for ancestor in with_ancestors(spec.parents):
            ordered.setdefault(ancestor.name, ancestor)
        ordered[spec.name] = spec
    return list(ordered.values())


def run_in_dependency_order(
    spark: SparkSession,
    func: Callable[[TableSpec, dict[str, Result]], Result],
    specs: Iterable[TableSpec],
) -> dict[str, Result]:
    """Apply ``func`` to the tables and their ancestors, starting each as soon as its parents have finished."""
    ordered = with_ancestors(specs)
    futures: dict[str, Future[Result]] = {}

    def run_after_parents(spec: TableSpec) -> Result:
        return func(
            spec,
            {parent.name: futures[parent.name].result() for parent in spec.parents},
        )

    with ThreadPoolExecutor(max(len(ordered), 1)) as pool:
        for spec in ordered:
            futures[spec.name] = pool.submit(
                inheritable_thread_target(spark)(run_after_parents), spec
            )
        return {name: future.result() for name, future in futures.items()}
