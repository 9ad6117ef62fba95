"""Column helpers for conditional logic, array literals and basic arithmetic."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Case = tuple[Column, object]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_matching_case(cases: Iterable[Case], default: object) -> Column:
    """Return the value of the first case whose condition is true, or ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def all_matching_cases(cases: Iterable[Case], element_type: str = "string") -> Column:
    """Return the values of all cases whose condition is true, as an array in input order.

    Concatenation supports code generation, whereas filtering nulls out of an array does not.
    """
    empty = empty_array(element_type)
    arrays = [
        F.when(cond, F.array(F.lit(value))).otherwise(empty) for cond, value in cases
    ]
    return F.concat(empty, *arrays)


def empty_array(element_type: str = "string") -> Column:
    """Return an empty array of the given element type."""
    return F.expr(f"cast(array() as array<{element_type}>)")


def number_array(numbers: Iterable[int]) -> Column:
    """Build a bigint array literal, sent to the JVM in one call instead of one per element."""
    return literal_array(numbers, "bigint")


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Like :func:`number_array`, for any JSON-serialisable values. Pass structs as mappings."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def safe_divide(
    dividend: Column | str, divisor: Column | str, if_empty: float = 0.0
) -> Column:
    """Return ``dividend / divisor``, or ``if_empty`` on a zero divisor or null input."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(if_empty))


def percent(part: Column, total: Column, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up, or 0 if ``total`` is zero."""
    return F.round(safe_divide(part * 100, total), decimals)
