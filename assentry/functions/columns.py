"""Column expression helpers shared across reports."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    transform,
    try_divide,
    when,
)


def is_event_type(*event_types: str) -> Column:
    """Return whether a flattened event has one of the given types."""
    return col("event_type").isin(*event_types)


def has_consent() -> Column:
    """Return whether a flattened event has consent."""
    return col("user_consent") == 1


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null when the denominator is 0."""
    return try_divide(numerator, denominator)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to two decimals. Return 0 when the denominator is 0.

    Integer arithmetic avoids floating-point error, so a tie such as 41/40 always rounds up.
    """
    doubled_denominator = when(denominator > 0, 2 * denominator)
    hundredths = call_function(
        "div", 200 * numerator + denominator, doubled_denominator
    )
    return coalesce(hundredths / 100, lit(0.0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a count column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it once per row.

    Predicate pushdown inlines a plain projection into every downstream filter that uses it. Spark
    does not inline generator output, and this generator yields exactly one row.
    """
    return explode(array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr``, evaluating it once however often it is used."""
    return transform(array(expr), func)[0]
