"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ringrank.plans import (
    activity,
    daily,
    estimates,
    evaluation,
    history,
    learning,
    loading,
    quality,
    queues,
    reports,
    scoring,
    streams,
    variants,
)

MODULES = (
    daily,
    scoring,
    queues,
    variants,
    quality,
    loading,
    reports,
    activity,
    history,
    evaluation,
    estimates,
    learning,
    streams,
)

# Every public function defined in one of these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
