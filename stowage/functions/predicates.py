"""Filter predicates in forms that Spark can push down to the Parquet reader.

Each predicate compares an unmodified column with a typed literal, so row groups and pages can be
skipped using their statistics. Combine predicates with ``&``, ``|`` and ``~``. SQL three-valued
logic applies: a comparison with null is unknown, and only true passes a filter.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    endswith,
    equal_null,
    expr,
    lit,
    startswith,
)

from stowage.functions.times import calendar_day, instant

Condition = Column | str

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "<=>": equal_null,
    "starts with": startswith,
    "ends with": endswith,
    "contains": contains,
}


def _to_literal(value: object) -> Column:
    """Build a literal, treating naive datetimes as UTC. Spark would use the system time zone."""
    if isinstance(value, date):
        return instant(value) if isinstance(value, datetime) else calendar_day(value)
    return lit(value)


def compare(field: str, comparison: str, value: object) -> Column:
    """Compare a top-level or nested field with a literal or another column.

    Supports the standard operators, null-safe equality (``<=>``), and ``starts with``,
    ``ends with`` and ``contains``, which match literally with no wildcards.
    """
    if comparison not in _COMPARISONS:
        raise ValueError(
            f"unknown comparison {comparison!r}; use one of {list(_COMPARISONS)}"
        )
    return _COMPARISONS[comparison](col(field), _to_literal(value))


def is_in(field: str, values: Iterable[object]) -> Column:
    """Build an IN predicate. If ``values`` contains null, non-matches are null instead of false."""
    return col(field).isin([_to_literal(value) for value in values])


def as_condition(condition: Condition) -> Column:
    """Convert a SQL expression string to a Column, or return a Column unchanged."""
    return expr(condition) if isinstance(condition, str) else condition


def any_of(conditions: Iterable[Condition]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, map(as_condition, conditions), lit(False))
