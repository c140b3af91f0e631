"""Finds the named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.jobs import queries as jobs
from tillroll.models import queries as models
from tillroll.plans import queries as plans
from tillroll.reports import queries as reports


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Each takes a session and a folder of tables, and leaves that folder unchanged."""
    return {
        name: function
        for module in (plans, jobs, reports, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
