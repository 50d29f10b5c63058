"""Registry of jobs by name, for the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tableguard import streaming
from tableguard.plans import (
    access,
    changes,
    full_run,
    layout,
    learning,
    loading,
    quality,
    reports,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    full_run,
    loading,
    changes,
    access,
    quality,
    reports,
    layout,
    learning,
    streaming,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
