"""Helpers for boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_false_or_null(condition: Column) -> Column:
    """Return whether a condition is false or null."""
    return ~condition.eqNullSafe(True)
