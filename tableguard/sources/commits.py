"""A commit log of numbered, immutable output directories.

Parquet cannot be updated in place, and a job may fail at any time. Each write therefore goes to a new
directory such as ``000003-append-monday``, which is committed by adding a marker file. Nothing is
renamed, overwritten or deleted. This is safe on object stores, and readers never see a partial write.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from enum import StrEnum
from itertools import takewhile

from pyspark.sql import SparkSession

from tableguard.folders import StoragePath

_MARKER = "_COMMITTED"
_LABEL = re.compile(r"[A-Za-z0-9_.-]+")


class Mode(StrEnum):
    """The write mode of a commit.

    ``LOAD`` resets the table's rows, quarantine, warnings and used labels. ``SNAPSHOT`` replaces
    the rows, ``APPEND`` adds to them, and ``UPSERT`` updates or inserts them by key; all three
    append to the quarantine. ``RETRY`` appends rows and replaces the quarantine.
    """

    LOAD = "load"
    SNAPSHOT = "snapshot"
    APPEND = "append"
    UPSERT = "upsert"
    RETRY = "retry"


@dataclass(frozen=True, order=True)
class Commit:
    """One output directory. The label is an idempotency key that prevents a write from being repeated."""

    number: int
    mode: Mode
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, mode, label = path.rpartition("/")[2].split("-", 2)
        return cls(int(number), Mode(mode), label, path)


def commits_since_last(
    commits: Sequence[Commit], modes: Collection[Mode]
) -> list[Commit]:
    """Return the last commit with one of ``modes`` and all later commits, or all commits if none matches."""
    start = max(
        (i for i, commit in enumerate(commits) if commit.mode in modes), default=0
    )
    return list(commits[start:])


class CommitLog:
    """The commits under one directory. Supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = StoragePath(spark, path)

    def history(self, before: str | None = None) -> list[Commit]:
        """Return completed commits from the last load up to, but excluding, the one labelled ``before``."""
        markers = self.folder.glob(f"*/{_MARKER}")
        completed = sorted(
            Commit.at(marker.removesuffix(f"/{_MARKER}")) for marker in markers
        )
        current = commits_since_last(completed, {Mode.LOAD})
        return list(takewhile(lambda commit: commit.label != before, current))

    def attempts(self) -> list[Commit]:
        """Return all commit attempts, including incomplete ones."""
        return sorted(Commit.at(path) for path in self.folder.glob("[0-9]*-*-*"))

    def superseded(self) -> list[str]:
        """Return the directories that the table no longer needs.

        These are commits before the last load, abandoned attempts, and row data replaced by a snapshot.
        The label and quarantine of a replaced commit remain in use.
        """
        current = self.history()
        obsolete_paths = [
            attempt.path
            for attempt in self.attempts()
            if current and attempt < current[-1] and attempt not in current
        ]
        replaced_paths = {commit.path for commit in current} - {
            commit.path for commit in commits_since_last(current, {Mode.SNAPSHOT})
        }
        return obsolete_paths + [
            path
            for path in self.folder.glob("*/part=rows")
            if path.rpartition("/")[0] in replaced_paths
        ]

    def last_load(self) -> int:
        """Return the number of the latest ``LOAD`` commit, or 0 if there is none."""
        return next(
            (commit.number for commit in self.history() if commit.mode is Mode.LOAD), 0
        )

    def find(self, label: str) -> Commit | None:
        return next(
            (commit for commit in self.history() if commit.label == label), None
        )

    def is_as_loaded(self, label: str, apart_from: str | None = None) -> bool:
        """Return whether the last load has this label and no later commits, ignoring the label ``apart_from``."""
        return [
            commit.label for commit in self.history() if commit.label != apart_from
        ] == [label]

    def commit(
        self, mode: Mode, label: str | None, write: Callable[[Commit], None]
    ) -> None:
        """Call ``write`` to populate a new directory and commit it, unless ``label`` is already committed.

        A load is skipped only if the table has not changed since; otherwise, repeating it resets the table.
        """
        if label is None:
            label = uuid.uuid4().hex[:12]
        elif not _LABEL.fullmatch(label):
            raise ValueError(
                f"label {label!r} may only hold letters, digits, '_', '.' and '-'"
            )
        elif self.is_as_loaded(label) if mode is Mode.LOAD else self.find(label):
            return
        number = 1 + max((attempt.number for attempt in self.attempts()), default=0)
        dir_name = f"{number:06d}-{mode}-{label}"
        write(Commit(number, mode, label, f"{self.folder.path}/{dir_name}"))
        self.folder.touch(f"{dir_name}/{_MARKER}")
