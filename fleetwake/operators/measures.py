"""Aggregates that can be computed by merging partial results."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.common import ColumnOrName, as_column


class Measure(NamedTuple):
    """A value expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]


def total(value: ColumnOrName) -> Measure:
    """Return a measure for the sum of ``value``, treating null partial sums as 0 when merging."""
    return Measure(
        as_column(value),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def max_measure(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum of ``value``, which is null if there are no values."""
    return Measure(as_column(value), F.max, F.greatest)


def min_measure(value: ColumnOrName) -> Measure:
    """Return a measure for the minimum of ``value``, which is null if there are no values."""
    return Measure(as_column(value), F.min, F.least)
