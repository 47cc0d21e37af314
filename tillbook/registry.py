"""Registry of the queries and jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("tillbook.plans", "tillbook.jobs", "tillbook.streaming", "tillbook.models")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions that take a session and a table source and return a DataFrame."""
    queries = {}
    for package in map(importlib.import_module, PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    positional = [
        name
        for name, param in signature.parameters.items()
        if param.kind is not param.KEYWORD_ONLY
    ]
    return (
        positional in (["spark", "source"], ["spark", "data_dir"])
        and signature.return_annotation == "DataFrame"
    )
