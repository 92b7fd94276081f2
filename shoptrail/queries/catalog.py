"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    behaviour,
    cleaning,
    customers,
    dashboard,
    incremental,
    recommendations,
    warehouse,
)

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        cleaning,
        warehouse,
        incremental,
        dashboard,
        behaviour,
        customers,
        recommendations,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
