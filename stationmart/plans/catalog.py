"""Registry of all named jobs, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationmart.plans import (
    audits,
    deliveries,
    estimates,
    loads,
    repairs,
    reports,
    steps,
    streams,
)

MODULES = (loads, reports, deliveries, audits, repairs, estimates, streams, steps)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
