"""Arithmetic expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a `Column`, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0.0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def sums(*col_names: str) -> list[Column]:
    """Build a sum aggregate per column, aliased to the same name, for rolling up counts."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in col_names]
