"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmatch.plans import (
    blending,
    estimates,
    evaluation,
    exploration,
    lists,
    loading,
    maintenance,
    regression,
    streams,
)

MODULES = (
    loading,
    exploration,
    regression,
    blending,
    evaluation,
    lists,
    maintenance,
    streams,
    estimates,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
