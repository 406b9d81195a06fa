"""Registry of predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import (
    archive,
    battery,
    bikes,
    demand,
    fleet,
    history,
    models,
    movement,
    quality,
    raw_files,
    serving,
    stations,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (raw_files, history, archive, quality, serving)
_MODULES = (
    *_JOB_MODULES,
    battery,
    bikes,
    demand,
    stations,
    movement,
    fleet,
    streams,
    models,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_default_time_params(name: str) -> dict[str, datetime]:
    """Return a query's datetime parameters and their default values."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if isinstance(parameter.default, datetime)
    }


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if its result cannot be expressed in plain SQL."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
