"""Jobs by name, for running any job from the command line or a scheduler."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landlens.plans import queries

#: Every public function of the jobs' module; a function that is called like what it wraps ends in _table.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name.removesuffix("_table"): job
    for name, job in vars(queries).items()
    if inspect.isfunction(job) and job.__module__ == queries.__name__ and not name.startswith("_")
}
