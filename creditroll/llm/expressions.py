"""Column expression helpers for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_extract_all, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every reference in an array function's lambda, once per element.
    """
    return transform(array(value), func)[0]


def matches(text: Column, pattern: str) -> Column:
    """Extract all matches of a Java regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), lit(0))
