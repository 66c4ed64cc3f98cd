"""Helpers for composing expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expression: Column) -> Column:
    """Prevent an expensive expression from being re-evaluated by a downstream filter.

    Predicate pushdown inlines the projected expression into the filter, which would parse every value twice.
    A single-row generator acts as a pushdown barrier.
    """
    return F.explode(F.array(expression))


def bind_once(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once and pass the result to ``func``.

    Inside a conditional or higher-order function, Spark would otherwise re-evaluate it per reference and per element.
    """
    return F.transform(F.array(expression), func)[0]


def typed_literal(collection: list | dict, data_type: str) -> Column:
    """Build a single typed literal from a list or dict. ``F.lit`` would build an expression for every element."""
    return F.from_json(F.lit(json.dumps(collection)), data_type)


def sql_double(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"
