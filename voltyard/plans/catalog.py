"""Registry of named queries: public functions in this package that require only ``spark`` and ``landing``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from voltyard.plans import (
    dashboard,
    electrical,
    energy,
    environment,
    ingestion,
    live,
    market,
    payloads,
    predictions,
    quality,
    refresh,
    residuals,
    sketches,
    strategy,
    thermal,
    upkeep,
    weather,
)

QUERY_MODULES = (
    ingestion,
    refresh,
    dashboard,
    energy,
    thermal,
    electrical,
    environment,
    residuals,
    quality,
    payloads,
    weather,
    market,
    strategy,
    upkeep,
    sketches,
    predictions,
    live,
)


def _is_query(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "landing"]


QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if _is_query(name, member)
}


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for a query run with its default arguments, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
