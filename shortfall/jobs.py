"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shortfall.plans import (
    catalog,
    cleaning,
    dashboard,
    estimates,
    evaluation,
    features,
    ingest,
    insights,
    refresh,
    scoring,
    supply,
    updates,
)
from shortfall.streaming import jobs as streaming

_MODULES = (
    ingest,
    cleaning,
    catalog,
    features,
    scoring,
    refresh,
    dashboard,
    evaluation,
    insights,
    supply,
    estimates,
    updates,
    streaming,
)

# A job is any public function defined in these modules whose first two parameters are spark and data_dir.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
