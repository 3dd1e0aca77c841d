"""Arithmetic column expressions that are defined for every input."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, exp, lit, split, try_divide


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles. One string literal keeps planning fast at any length."""
    text = ",".join(repr(float(value)) for value in values)
    return (split(lit(text), ",") if text else array()).cast("array<double>")
