"""Helpers for combining nullable boolean predicates."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def fails(condition: Column) -> Column:
    """Return true if ``condition`` is false or null, so missing values fail the check."""
    return ~condition.eqNullSafe(True)


def in_range(value: Column, lower: int, upper: int) -> Column:
    """Check an inclusive range, evaluating ``value`` once where ``between`` would do so twice."""
    return F.abs(value - (lower + upper) / 2) <= (upper - lower) / 2
