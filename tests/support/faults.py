"""Helpers for injecting commit failures and detecting file modifications."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from tableguard.folders import StoragePath


@contextmanager
def stopped_at(folder_name, *, committed=False):
    """Inject a failure at the first commit in ``folder_name`` and assert that the block raises.

    The failure occurs just after the commit marker is written if ``committed`` is true, otherwise just before.
    """
    original_touch = StoragePath.touch

    def touch_or_fail(folder, name):
        is_target = folder.path.endswith(f"/{folder_name}")
        if committed or not is_target:
            original_touch(folder, name)
        if is_target:
            raise RuntimeError("stopped for the test")

    with patch.object(StoragePath, "touch", touch_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def get_file_mtimes(root):
    """Map each file under ``root`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }
