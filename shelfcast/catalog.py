"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    conditioning,
    datasets,
    evaluation,
    experiments,
    exploration,
    features,
    ingestion,
    messages,
    pooled_forecasts,
    preparation,
    series_forecasts,
    serving,
    training,
)
from shelfcast.streaming import demand, scoring

# Every public function defined in these modules is registered as a job.
_JOB_MODULES = (
    preparation,
    exploration,
    ingestion,
    features,
    conditioning,
    datasets,
    series_forecasts,
    pooled_forecasts,
    training,
    serving,
    messages,
    evaluation,
    experiments,
    demand,
    scoring,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
