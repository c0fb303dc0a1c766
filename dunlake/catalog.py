"""Query registry. A query is a public function in an area's ``queries`` module that takes (spark, data_dir)."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

AREAS = (
    "dunlake.plans.campaigns",
    "dunlake.plans.portfolio",
    "dunlake.plans.assignment",
    "dunlake.plans.history",
    "dunlake.plans.archive",
    "dunlake.plans.payments",
    "dunlake.plans.dialer",
    "dunlake.plans.outreach",
    "dunlake.plans.models",
    "dunlake.plans.morning",
    "dunlake.streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the queries for one of ``AREAS``, keyed by name in definition order."""
    module = import_module(f"{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
