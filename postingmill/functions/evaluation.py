"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluated_once(value: Column) -> Column:
    """Wrap ``value`` for projection so downstream filters and aggregates reuse the result.

    Catalyst would otherwise inline the expression at every reference. It does not inline across
    a generator.
    """
    return F.explode(F.array(value))
